labelled AS (
    SELECT coalesce(region, 'forecast') AS region, datadate, coalesce(datatime, 0) AS datatime,
        validitydate, coalesce(validitytime, 0) AS validitytime, perturbationnumber, latitude, longitude, value
    FROM hourly_forecasts
)
