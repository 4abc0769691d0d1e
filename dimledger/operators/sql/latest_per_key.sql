SELECT id, user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db, load_batch
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_db DESC, id DESC) AS rn
      FROM user_changes WHERE ts_db IS NOT NULL)
WHERE rn = 1
