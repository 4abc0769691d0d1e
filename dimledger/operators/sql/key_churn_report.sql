WITH compared AS (
  SELECT user_id, CAST(ts_db AS DATE) AS on_date, row_number() OVER w > 1 AND
         (first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w) AS change
  FROM user_changes WHERE user_id IS NOT NULL AND ts_db IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_db, id)
)
SELECT user_id, on_date, count(*) AS changes FROM compared WHERE change GROUP BY ALL HAVING count(*) > 3
