WITH o AS (
  SELECT lag(id) OVER w AS pid, first_name IS DISTINCT FROM lag(first_name) OVER w AS f,
         last_name IS DISTINCT FROM lag(last_name) OVER w AS l, email IS DISTINCT FROM lag(email) OVER w AS e
  FROM user_history WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY actual_from ASC NULLS LAST, id)),
t AS (SELECT * FROM o WHERE pid IS NOT NULL)
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE f) AS transitions FROM t
UNION ALL SELECT 'last_name', count(*) FILTER (WHERE l) FROM t
UNION ALL SELECT 'email', count(*) FILTER (WHERE e) FROM t
UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT (f OR l OR e)) FROM t
