SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS key_rank, user_id,
       count(*) AS row_count, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM user_changes) AS share
FROM user_changes WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY key_rank <= 10
