SELECT if(datadate < 20260301, 'archive', 'hourly_forecasts') AS table_name,
    * REPLACE (if(units = '°C', value + 273.15, value) AS value, if(units = '°C', 'K', units) AS units)
FROM hourly_forecasts
UNION ALL BY NAME
SELECT 'archive' AS table_name, * FROM seasonal_forecasts
