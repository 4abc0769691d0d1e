WITH by_hand AS (
  SELECT user_id FROM user_history WHERE user_id IS NOT NULL GROUP BY user_id HAVING NOT bool_or(COALESCE(is_actual, FALSE))
),
images AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, 1 AS from_log, id, CAST(NULL AS BIGINT) AS kept FROM user_changes
  UNION ALL
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, 0, id, id FROM user_history
),
counting AS (
  SELECT *, max(kept) OVER (PARTITION BY user_id, ts_db) AS kept_id, row_number() OVER (PARTITION BY user_id, ts_db ORDER BY from_log DESC, id DESC) AS n
  FROM images WHERE ts_db IS NOT NULL AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM by_hand))
),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(email) OVER w AS e
  FROM counting WHERE n = 1 WINDOW w AS (PARTITION BY user_id ORDER BY ts_db)
),
versions AS (
  SELECT *, CASE WHEN user_id IS NOT NULL THEN lead(ts_db) OVER (PARTITION BY user_id ORDER BY ts_db) END AS ends
  FROM compared WHERE user_id IS NULL OR place = 1 OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR email IS DISTINCT FROM e
)
SELECT COALESCE(kept_id, (SELECT COALESCE(max(id), 0) FROM user_history) + row_number() OVER (PARTITION BY kept_id IS NULL ORDER BY ts_db, user_id NULLS LAST)) AS id,
       user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, ts_db AS actual_from, ends AS actual_to, ends IS NULL AS is_actual
FROM versions
UNION ALL
SELECT * FROM user_history WHERE ts_db IS NULL OR user_id IN (SELECT user_id FROM by_hand)
