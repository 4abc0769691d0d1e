SELECT (SELECT COALESCE(MAX(ts_db), TIMESTAMP '1900-01-01 00:00:00') FROM user_history) AS mark
