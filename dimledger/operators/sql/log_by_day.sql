SELECT *, CAST(ts_db AS DATE) AS log_date FROM user_changes
