-- uses: newest
SELECT region, validitydate, validitytime, datadate, datatime, perturbationnumber, count(*) AS row_count,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value, is_latest
FROM newest
GROUP BY ALL
