-- uses: dated_runs, hourly_slots
SELECT DISTINCT bucket, replace(key_form, 'DATE', run_date) AS object_key, run_date, forecast_type, cycle,
    'ens1' AS model, '0p25' AS resol, 'enfo' AS stream, '2t' AS param, 'sfc' AS levtype, [24, 48, 72] AS step_hours
FROM dated_runs JOIN hourly_slots ON job = 'hourly'
WHERE run_date IS NOT NULL
