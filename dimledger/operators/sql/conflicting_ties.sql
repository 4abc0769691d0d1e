SELECT user_id, ts_db, count(*) AS row_count,
       count(DISTINCT struct_pack(f := first_name, l := last_name, e := email)) AS variants, max(id) AS winner_id
FROM user_changes WHERE user_id IS NOT NULL AND ts_db IS NOT NULL
GROUP BY user_id, ts_db HAVING count(DISTINCT struct_pack(f := first_name, l := last_name, e := email)) >= 2
