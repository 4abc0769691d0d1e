WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
        FROM user_changes WHERE ts_db > (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history))
  WHERE rn = 1
)
SELECT (SELECT count(*) FROM staged) AS staged_rows, (SELECT count(*) FROM user_history) AS dim_rows,
       CASE WHEN (SELECT count(*) FROM staged) = 0 THEN 'skip'
            WHEN (SELECT count(*) FROM user_history) = 0 THEN 'full_load' ELSE 'merge' END AS load_mode
