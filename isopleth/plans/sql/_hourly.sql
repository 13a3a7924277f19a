hourly AS (
    SELECT *,
        if(longitude >= 180, longitude - 360, longitude) AS signed,
        abs(latitude) <= 85.0511287798066e0 AND longitude >= -180 AND longitude < 360 AS mappable,
        CASE WHEN latitude BETWEEN 24 AND 50 AND signed BETWEEN -125 AND -66 THEN 'us48'
             WHEN latitude BETWEEN 34 AND 72 AND signed BETWEEN -25 AND 60 THEN 'europe' END AS in_window,
        CASE WHEN validitydate BETWEEN 10000101 AND 99991231 AND coalesce(validitytime, 0) BETWEEN 0 AND 2359
             THEN try_strptime(printf('%d %04d', validitydate, coalesce(validitytime, 0)), '%Y%m%d %H%M')
             END AS valid_time,
        lower(trim(ltrim(trim(units, E' \t\r\n'), '°º'), E' \t\r\n')) AS unit_name,
        CASE WHEN NOT isfinite(value) THEN NULL
             WHEN unit_name IN ('k', 'kelvin') THEN value
             WHEN unit_name IN ('c', 'celsius') THEN value + 273.15
             WHEN unit_name IN ('f', 'fahrenheit') THEN (value - 32) * 5 / 9 + 273.15 END AS kelvin
    FROM hourly_forecasts
)
