SELECT batch_no, record_uuid, first_name, last_name, email,
       concat_ws(',', CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
                 CASE WHEN email IS NULL THEN 'email' END) AS missing
FROM (SELECT DISTINCT batch_no, record_uuid, first_name, last_name, birthday, email, created_at, updated_at, ts_db FROM person_records)
WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
