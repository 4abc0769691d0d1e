WITH staged AS (
  SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
                     FROM user_changes WHERE ts_db > TIMESTAMP '1900-01-01 00:00:00') WHERE rn = 1)
SELECT CAST(0 + row_number() OVER (ORDER BY actual_from, user_id NULLS LAST) AS BIGINT) AS id,
       user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, actual_from, actual_to, is_actual
FROM (SELECT user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, ts_db AS actual_from, CAST(NULL AS TIMESTAMP) AS actual_to, TRUE AS is_actual FROM (SELECT * FROM staged))
