SELECT id, user_id, CAST(epoch_us(actual_to) - epoch_us(actual_from) AS DOUBLE) / 1000000.0 AS seconds
FROM user_history WHERE actual_from IS NOT NULL AND actual_to IS NOT NULL
