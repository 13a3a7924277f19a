-- uses: dated_runs, seasonal_slots
SELECT DISTINCT bucket, replace(key_form, 'DATE', run_date) AS object_key, run_date, lead AS leadtime_month,
    run_date[1:4] AS request_year, run_date[5:6] AS request_month,
    '51' AS forecast_system, '2m_temperature' AS variable, 'monthly_mean' AS product_type, 'grib' AS data_format
FROM dated_runs JOIN seasonal_slots ON job = 'seasonal'
WHERE run_date IS NOT NULL
