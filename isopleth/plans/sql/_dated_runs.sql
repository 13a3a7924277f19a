dated_runs AS (
    SELECT *,
        strftime(run_day, '%Y%m%d') AS run_date,
        CASE WHEN job = 'seasonal' THEN run_day + INTERVAL '5 days 12 hours' END AS release_at,
        started_at AT TIME ZONE 'UTC' AS started
    FROM (
        SELECT *, CASE
            WHEN forecast_date IS NULL AND job = 'seasonal'
                THEN date_trunc('month', logical_at AT TIME ZONE 'America/New_York')
            WHEN forecast_date IS NULL THEN logical_at AT TIME ZONE 'America/New_York'
            WHEN regexp_full_match(forecast_date, if(job = 'seasonal', '[0-9]{6}01', '[0-9]{8}'))
                AND forecast_date NOT LIKE '0000%' THEN try_strptime(forecast_date, '%Y%m%d')
            END::DATE AS run_day
        FROM ingest_runs
    )
)
