SELECT user_id, count(*) AS row_count, count(DISTINCT load_batch) AS batches,
       min(ts_db) AS first_ts, max(ts_db) AS last_ts
FROM user_changes WHERE user_id IS NOT NULL GROUP BY user_id
