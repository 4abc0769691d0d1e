WITH gone AS (
  SELECT user_id FROM user_history WHERE user_id IS NOT NULL GROUP BY user_id HAVING NOT bool_or(COALESCE(is_actual, FALSE))
)
SELECT 'user_changes' AS table_name, id, user_id FROM user_changes WHERE user_id IN (SELECT user_id FROM gone)
UNION ALL
SELECT 'user_history', id, user_id FROM user_history WHERE user_id IN (SELECT user_id FROM gone)
