SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, count(DISTINCT user_id) AS key_count
FROM user_history WHERE is_actual AND user_id IS NOT NULL AND email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
