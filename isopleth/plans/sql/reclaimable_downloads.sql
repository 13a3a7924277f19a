-- uses: dated_runs, hourly_slots, staged
SELECT DISTINCT bucket, replace(key_form, 'DATE', run_date) AS object_key, size_bytes
FROM dated_runs
JOIN hourly_slots ON job = 'hourly'
JOIN staged ON starts_ok AND staged_path = bucket || '/' || replace(key_form, 'DATE', run_date)
QUALIFY count(*) OVER (PARTITION BY run_id) = 4
