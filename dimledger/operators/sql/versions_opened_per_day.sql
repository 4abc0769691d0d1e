WITH e AS (
  SELECT CAST(actual_from AS DATE) AS on_date, 1 AS o, 0 AS c FROM user_history
  UNION ALL SELECT CAST(actual_to AS DATE), 0, 1 FROM user_history)
SELECT on_date, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM e WHERE on_date IS NOT NULL GROUP BY on_date
