SELECT c.id, c.user_id, c.ts_db, max(h.id) AS version_id
FROM user_changes c LEFT JOIN user_history h
  ON h.user_id = c.user_id AND h.actual_from <= c.ts_db AND (h.actual_to IS NULL OR c.ts_db < h.actual_to)
WHERE c.user_id IS NOT NULL AND c.ts_db IS NOT NULL
GROUP BY c.id, c.user_id, c.ts_db
