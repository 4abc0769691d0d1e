SELECT lower(regexp_replace(regexp_replace(record_uuid, '^\s+|\s+$', '', 'g'), '^\{((?s).*)\}$', '\1')) AS user_id, first_name, last_name, CAST(birthday AS DATE) AS birthday, email,
       created_at, updated_at, ts_db, CAST(batch_no AS INTEGER) AS load_batch
FROM person_records
