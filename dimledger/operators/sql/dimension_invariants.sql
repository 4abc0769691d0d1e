WITH o AS (
  SELECT id, user_id, is_actual, actual_from, actual_to,
         lag(id) OVER w AS pid, lead(id) OVER w AS nid, lead(actual_from) OVER w AS nf,
         first_name IS NOT DISTINCT FROM lag(first_name) OVER w
           AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
           AND email IS NOT DISTINCT FROM lag(email) OVER w AS same_prev,
         count(*) FILTER (WHERE is_actual) OVER (PARTITION BY user_id) AS ncur,
         row_number() OVER (PARTITION BY user_id ORDER BY actual_from DESC NULLS FIRST, id DESC) AS rlast
  FROM user_history WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY actual_from ASC NULLS LAST, id))
SELECT 'flag' AS rule_name, id, user_id FROM user_history WHERE coalesce(is_actual, FALSE) <> (actual_to IS NULL)
UNION ALL SELECT 'from', id, user_id FROM user_history WHERE actual_from IS NULL OR actual_from IS DISTINCT FROM ts_db
UNION ALL SELECT 'interval', id, user_id FROM user_history WHERE actual_to <= actual_from
UNION ALL SELECT 'required', id, user_id FROM user_history WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
UNION ALL SELECT 'current', id, user_id FROM o WHERE ncur > 1 AND is_actual
UNION ALL SELECT 'closed_only', id, user_id FROM o WHERE ncur = 0 AND rlast = 1
UNION ALL SELECT 'gap', id, user_id FROM o WHERE nid IS NOT NULL AND actual_to IS DISTINCT FROM nf
UNION ALL SELECT 'same', id, user_id FROM o WHERE pid IS NOT NULL AND same_prev
