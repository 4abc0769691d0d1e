SELECT user_id, CAST(count(*) AS DOUBLE) AS rows_est FROM user_changes
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 0.01 * (SELECT count(*) FROM user_changes)
