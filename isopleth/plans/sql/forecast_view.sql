-- uses: selected
SELECT tile AS region, valid_time, latitude, longitude, value,
    (SELECT CASE count(DISTINCT label) WHEN 0 THEN '' WHEN 1 THEN min(label) END FROM selected) AS units,
    is_latest
FROM selected
