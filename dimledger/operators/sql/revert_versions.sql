WITH o AS (
  SELECT id, user_id, first_name, last_name, email, row_number() OVER (PARTITION BY user_id ORDER BY actual_from ASC NULLS LAST, id) AS pos
  FROM user_history WHERE user_id IS NOT NULL)
SELECT v.id, v.user_id, arg_max(u.id, u.pos) AS reverted_to
FROM o v JOIN o u ON u.user_id = v.user_id AND u.pos < v.pos - 1
  AND u.first_name IS NOT DISTINCT FROM v.first_name AND u.last_name IS NOT DISTINCT FROM v.last_name
  AND u.email IS NOT DISTINCT FROM v.email
GROUP BY v.id, v.user_id
