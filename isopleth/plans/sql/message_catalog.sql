-- uses: labelled
SELECT region, datadate, datatime, validitydate, validitytime, perturbationnumber, count(*) AS row_count
FROM labelled
GROUP BY ALL
