SELECT user_id, ts_db, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM user_changes GROUP BY user_id, first_name, last_name, birthday, email, created_at, updated_at, ts_db HAVING count(*) >= 2
