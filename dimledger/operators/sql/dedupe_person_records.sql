SELECT batch_no, record_uuid, first_name, last_name, birthday, email, created_at, updated_at, ts_db, count(*) AS copies FROM person_records GROUP BY batch_no, record_uuid, first_name, last_name, birthday, email, created_at, updated_at, ts_db
