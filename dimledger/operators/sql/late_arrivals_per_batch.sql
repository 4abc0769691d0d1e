WITH b AS (SELECT load_batch, max(ts_db) AS bmax FROM user_changes GROUP BY load_batch),
p AS (SELECT load_batch, max(bmax) OVER (ORDER BY load_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM b)
SELECT c.load_batch, p.prior_max, count(*) AS row_count,
       count(*) FILTER (WHERE c.ts_db <= p.prior_max) AS late_rows, count(*) FILTER (WHERE c.ts_db IS NULL) AS null_ts
FROM user_changes c JOIN p ON p.load_batch = c.load_batch GROUP BY c.load_batch, p.prior_max
