WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
        FROM user_changes WHERE ts_db > (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history))
  WHERE rn = 1
)
SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, ts_db AS actual_from, CAST(NULL AS TIMESTAMP) AS actual_to, TRUE AS is_actual FROM (SELECT s.* FROM staged s WHERE s.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = s.user_id))
