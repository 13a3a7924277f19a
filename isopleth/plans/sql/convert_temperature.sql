-- uses: cells, grid_units
SELECT grid_id, time_text AS valid_time, lat, lon, anomaly AS is_difference,
    degrees_c * 9 / 5 + if(anomaly, 0, 32) AS fahrenheit,
    degrees_c AS celsius,
    degrees_c + if(anomaly, 0, 273.15) AS kelvin
FROM (
    SELECT *, lower(trim(ltrim(unit, '°º'), E' \t\r\n')) AS unit_name,
        CASE WHEN unit_name IN ('c', 'celsius') THEN number
             WHEN unit_name IN ('k', 'kelvin') THEN number - if(anomaly, 0, 273.15)
             WHEN unit_name IN ('f', 'fahrenheit') THEN (number - if(anomaly, 0, 32)) * 5 / 9 END AS degrees_c
    FROM cells JOIN grid_units USING (grid_id)
    WHERE number IS NOT NULL
)
