WITH k AS (SELECT user_id FROM user_history WHERE user_id IS NOT NULL
           GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT *, CAST(row_number() OVER (ORDER BY actual_from ASC NULLS LAST, id) AS INTEGER) AS version_no
FROM user_history WHERE user_id = (SELECT user_id FROM k)
