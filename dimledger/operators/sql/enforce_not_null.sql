WITH c AS (SELECT batch_no, count(*) FILTER (WHERE first_name IS NULL) AS f,
                  count(*) FILTER (WHERE last_name IS NULL) AS l, count(*) FILTER (WHERE email IS NULL) AS e
           FROM person_records GROUP BY batch_no)
SELECT batch_no, 'first_name' AS column_name, f AS null_rows, f + l + e = 0 AS accepted FROM c
UNION ALL SELECT batch_no, 'last_name', l, f + l + e = 0 FROM c
UNION ALL SELECT batch_no, 'email', e, f + l + e = 0 FROM c
