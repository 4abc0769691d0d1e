SELECT 'user_changes' AS table_name, TRUE AS existed UNION ALL SELECT 'user_history', TRUE
