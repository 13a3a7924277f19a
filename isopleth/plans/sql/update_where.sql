SELECT * REPLACE (
    if(region IN ('US48', 'conus'), 'us48', region) AS region,
    if(region IN ('US48', 'conus'), 'K', units) AS units
)
FROM hourly_forecasts
