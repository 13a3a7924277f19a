SELECT region, datadate, datatime, perturbationnumber,
    count(*) AS row_count, max(value) FILTER (isfinite(value)) AS max_value
FROM hourly_forecasts
GROUP BY ALL
