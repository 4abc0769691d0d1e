WITH o AS (
  SELECT id, user_id, first_name, last_name, email, birthday, created_at, lag(id) OVER w AS pid,
         lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe,
         lag(birthday) OVER w AS pb, lag(created_at) OVER w AS pc
  FROM user_changes WHERE user_id IS NOT NULL AND ts_db IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_db, id))
SELECT id, user_id, pid AS prev_id FROM o
WHERE pid IS NOT NULL
  AND first_name IS NOT DISTINCT FROM pf AND last_name IS NOT DISTINCT FROM pl AND email IS NOT DISTINCT FROM pe
  AND (birthday IS DISTINCT FROM pb OR created_at IS DISTINCT FROM pc)
