WITH d AS (SELECT batch_no, record_uuid, first_name, last_name, birthday, email, created_at, updated_at, ts_db, count(*) AS copies FROM person_records GROUP BY batch_no, record_uuid, first_name, last_name, birthday, email, created_at, updated_at, ts_db)
SELECT batch_no, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL) AS violating_rows,
       count(*) FILTER (WHERE record_uuid IS NULL) AS null_uuids,
       count(*) FILTER (WHERE record_uuid IS NOT NULL AND NOT regexp_full_match(record_uuid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS noncanonical_uuids,
       count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL) = 0 AS accepted
FROM d GROUP BY batch_no
