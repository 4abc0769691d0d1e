SELECT user_id, count(*) AS versions, min(actual_from) AS first_from, max(actual_from) AS last_from,
       count(*) FILTER (WHERE is_actual) AS current_rows
FROM user_history WHERE user_id IS NOT NULL GROUP BY user_id
