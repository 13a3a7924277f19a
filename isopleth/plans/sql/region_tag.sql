-- uses: hourly
SELECT CASE WHEN region IN ('us48', 'europe') THEN region
            WHEN latitude BETWEEN 34 AND 72 AND signed BETWEEN -25 AND 45 THEN 'europe'
            ELSE 'forecast' END AS tile,
    region, datadate, datatime, validitydate, validitytime, perturbationnumber, latitude, longitude, value
FROM hourly
WHERE tile != 'us48'
