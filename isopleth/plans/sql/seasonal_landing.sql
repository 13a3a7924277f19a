-- uses: dated_runs, seasonal_slots, last_writes, staged
SELECT run_id, lead AS fcmonth, wanted.bucket, run_date, wanted.object_key,
    CASE WHEN run_date IS NULL THEN 'bad_date'
         WHEN release_at > started + INTERVAL 168 HOUR THEN 'unreleased'
         WHEN objects.intact THEN 'skip'
         WHEN staged.intact THEN 'reuse'
         ELSE 'fetch' END AS action,
    CASE action WHEN 'skip' THEN objects.size_bytes WHEN 'reuse' THEN staged.size_bytes END AS size_bytes
FROM (
    SELECT *, replace(key_form, 'DATE', run_date) AS object_key FROM dated_runs JOIN seasonal_slots ON job = 'seasonal'
) wanted
LEFT JOIN objects ON objects.bucket = wanted.bucket AND objects.object_key = wanted.object_key
LEFT JOIN staged ON staged_path = wanted.bucket || '/' || wanted.object_key
