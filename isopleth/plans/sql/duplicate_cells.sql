-- uses: cells
SELECT grid_id, instant AS valid_time, lat AS latitude, signed AS longitude, count(*) AS copies
FROM cells
WHERE instant IS NOT NULL AND isfinite(lat) AND isfinite(lon)
GROUP BY ALL
HAVING copies > 1
