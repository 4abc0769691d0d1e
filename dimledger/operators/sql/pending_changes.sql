WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
        FROM user_changes WHERE ts_db > (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history))
  WHERE rn = 1
),
d AS (SELECT s.user_id, h.id, h.first_name IS DISTINCT FROM s.first_name AS f,
             h.last_name IS DISTINCT FROM s.last_name AS l, h.email IS DISTINCT FROM s.email AS e
      FROM staged s JOIN user_history h ON h.user_id = s.user_id AND h.is_actual AND (h.first_name IS DISTINCT FROM s.first_name OR h.last_name IS DISTINCT FROM s.last_name OR h.email IS DISTINCT FROM s.email))
SELECT user_id, max(id) AS version_id, arg_max(f, id) AS first_name_changed, arg_max(l, id) AS last_name_changed,
       arg_max(e, id) AS email_changed
FROM d GROUP BY user_id
