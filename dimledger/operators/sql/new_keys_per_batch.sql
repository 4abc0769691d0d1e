WITH k AS (SELECT user_id, min(load_batch) AS fb FROM user_changes WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT fb, count(*) AS c FROM k
      WHERE NOT EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = k.user_id) GROUP BY fb)
SELECT b.load_batch, CAST(COALESCE(n.c, 0) AS BIGINT) AS new_keys
FROM (SELECT DISTINCT load_batch FROM user_changes) b LEFT JOIN n ON n.fb = b.load_batch
