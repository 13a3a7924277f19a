-- uses: dated_runs, hourly_slots, staged
SELECT run_id, bucket, run_date,
    CASE WHEN run_date IS NULL THEN 'bad_date' WHEN count(size_bytes) = 4 THEN 'landed' ELSE 'incomplete' END AS status,
    count(size_bytes)::INTEGER AS ready_files,
    if(count(size_bytes) = 4, sum(size_bytes), 0)::BIGINT AS landed_bytes
FROM dated_runs
JOIN hourly_slots ON job = 'hourly'
LEFT JOIN staged ON starts_ok AND staged_path = bucket || '/' || replace(key_form, 'DATE', run_date)
GROUP BY run_id, bucket, run_date
