WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
        FROM user_changes WHERE ts_db > (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history))
  WHERE rn = 1
),
closed AS (
  SELECT h.id, h.user_id, h.first_name, h.last_name, h.birthday, h.email, h.created_at, h.updated_at, h.ts_db,
         h.actual_from,
         CASE WHEN s.user_id IS NOT NULL THEN s.ts_db ELSE h.actual_to END AS actual_to,
         CASE WHEN s.user_id IS NOT NULL THEN FALSE ELSE h.is_actual END AS is_actual
  FROM user_history h
  LEFT JOIN staged s ON h.user_id = s.user_id AND h.is_actual AND (h.first_name IS DISTINCT FROM s.first_name OR h.last_name IS DISTINCT FROM s.last_name OR h.email IS DISTINCT FROM s.email)
),
opened AS (SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, ts_db AS actual_from, CAST(NULL AS TIMESTAMP) AS actual_to, TRUE AS is_actual FROM (SELECT s.* FROM staged s WHERE EXISTS (SELECT 1 FROM closed c WHERE c.user_id = s.user_id AND c.actual_to = s.ts_db)) UNION ALL SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, ts_db AS actual_from, CAST(NULL AS TIMESTAMP) AS actual_to, TRUE AS is_actual FROM (SELECT s.* FROM staged s WHERE s.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = s.user_id)))
SELECT id, user_id, actual_from FROM (SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM user_history) + row_number() OVER (ORDER BY actual_from, user_id NULLS LAST) AS BIGINT) AS id,
       user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, actual_from, actual_to, is_actual
FROM (SELECT * FROM opened))
