SELECT * FROM user_history
WHERE actual_from IS NOT NULL AND actual_from <= TIMESTAMP '2026-05-15 00:00:00'
  AND (actual_to IS NULL OR TIMESTAMP '2026-05-15 00:00:00' < actual_to)
