-- uses: labelled
SELECT * FROM labelled
QUALIFY rank() OVER (
    PARTITION BY region, datadate, datatime, validitydate, validitytime ORDER BY perturbationnumber NULLS LAST
) = 1
