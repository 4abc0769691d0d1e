SELECT load_batch, count(*) AS row_count,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
       count(*) FILTER (WHERE ts_db IS NULL) AS null_ts,
       min(ts_db) AS min_ts, max(ts_db) AS max_ts, min(id) AS min_id, max(id) AS max_id
FROM user_changes GROUP BY load_batch
