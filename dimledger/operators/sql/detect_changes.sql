WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
        FROM user_changes WHERE ts_db > (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history))
  WHERE rn = 1
)
SELECT s.user_id, s.ts_db,
       CASE WHEN EXISTS (SELECT 1 FROM user_history h WHERE h.is_actual AND h.user_id = s.user_id AND (h.first_name IS DISTINCT FROM s.first_name OR h.last_name IS DISTINCT FROM s.last_name OR h.email IS DISTINCT FROM s.email)) THEN 'changed'
            WHEN s.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = s.user_id) THEN 'new'
            ELSE 'unchanged' END AS change_kind
FROM staged s
