WITH b AS (SELECT min(CAST(actual_from AS DATE)) AS lo, max(CAST(actual_from AS DATE)) AS hi FROM user_history),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS on_date FROM b)
SELECT d.on_date, count(h.id) AS current_rows, count(DISTINCT h.user_id) AS current_keys
FROM d LEFT JOIN user_history h
  ON h.actual_from < d.on_date + INTERVAL 1 DAY
 AND (h.actual_to IS NULL OR h.actual_to >= d.on_date + INTERVAL 1 DAY)
GROUP BY d.on_date
