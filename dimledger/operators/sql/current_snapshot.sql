SELECT * FROM user_history WHERE is_actual
