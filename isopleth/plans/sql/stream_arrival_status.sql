-- uses: hourly_slots, seasonal_slots, last_writes
SELECT bucket, job, run_date, count(*) AS write_count, max(written_at) AT TIME ZONE 'UTC' AS last_written_at,
    (count(DISTINCT object_key) FILTER (intact))::INTEGER AS intact_objects,
    intact_objects = if(job = 'hourly', 4, 6) AS complete
FROM (SELECT *, nullif(regexp_extract(object_key, 'date=([0-9]{8})', 1), '') AS run_date FROM lake_writes)
JOIN (SELECT 'hourly' AS job, key_form FROM hourly_slots UNION ALL SELECT 'seasonal', key_form FROM seasonal_slots)
    ON object_key = replace(key_form, 'DATE', run_date)
JOIN last_writes USING (bucket, object_key)
GROUP BY bucket, job, run_date
