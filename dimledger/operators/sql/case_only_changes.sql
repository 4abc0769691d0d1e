WITH o AS (
  SELECT id, user_id, first_name, last_name, email, lag(id) OVER w AS pid, lag(first_name) OVER w AS pf,
         lag(last_name) OVER w AS pl, lag(email) OVER w AS pe
  FROM user_changes WHERE user_id IS NOT NULL AND ts_db IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_db, id))
SELECT id, user_id, pid AS prev_id FROM o
WHERE pid IS NOT NULL
  AND (first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl OR email IS DISTINCT FROM pe)
  AND lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(pf, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(pl, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(pe, '^\s+|\s+$', '', 'g'))
