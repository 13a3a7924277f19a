WITH best AS (
    SELECT *, nullif(trim(units, E' \t\r\n'), '') AS label,
        datadate IS NOT DISTINCT FROM max(datadate) OVER () AS is_latest
    FROM seasonal_forecasts
    WHERE region = 'us48'
    QUALIFY rank() OVER (PARTITION BY validitydate ORDER BY datadate DESC NULLS LAST, perturbationnumber NULLS LAST) = 1
), cropped AS (
    SELECT * FROM best
    WHERE latitude BETWEEN 24 AND 50 AND if(longitude >= 180, longitude - 360, longitude) BETWEEN -125 AND -66
)
SELECT region,
    if(validitydate BETWEEN 10000101 AND 99991231, try_strptime(validitydate::VARCHAR, '%Y%m%d'), NULL) AS valid_time,
    latitude, longitude, value,
    (SELECT CASE count(DISTINCT label) WHEN 0 THEN '' WHEN 1 THEN min(label) END FROM cropped) AS units,
    is_latest
FROM cropped
