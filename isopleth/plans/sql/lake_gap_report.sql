-- uses: dated_runs, hourly_slots, last_writes, staged
WITH days AS (
    SELECT bucket, unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS forecast_day
    FROM dated_runs WHERE job = 'hourly' GROUP BY bucket
), expected AS (
    SELECT bucket, replace(key_form, 'DATE', strftime(forecast_day, '%Y%m%d')) AS object_key, forecast_day
    FROM (SELECT *, unnest((SELECT list(key_form) FROM hourly_slots)) AS key_form FROM days)
)
SELECT expected.*,
    CASE WHEN source_uri IS NULL THEN 'absent' WHEN content IS NULL THEN 'deleted' ELSE 'broken' END AS lake_state,
    if(staged.intact, 'reuse', 'fetch') AS action
FROM expected
LEFT JOIN last_writes USING (bucket, object_key)
LEFT JOIN staged ON staged_path = expected.bucket || '/' || expected.object_key
WHERE last_writes.intact IS NOT TRUE
