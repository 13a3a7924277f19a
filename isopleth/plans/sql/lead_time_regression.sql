-- uses: hourly
WITH examples AS (
    SELECT region, valid_time >= TIMESTAMP '2026-03-16' AS test,
        avg(kelvin) FILTER (steprange = '72') AS x, avg(kelvin) FILTER (steprange = '24') AS y
    FROM hourly
    WHERE region IN ('us48', 'europe') AND valid_time IS NOT NULL AND mappable
    GROUP BY region, valid_time, latitude, signed
    HAVING x IS NOT NULL AND y IS NOT NULL
), models AS (
    SELECT region, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM examples WHERE NOT test GROUP BY region HAVING count(DISTINCT x) > 1
)
SELECT region, count(*) FILTER (NOT test) AS train_count, count(*) FILTER (test) AS test_count, intercept, slope,
    sqrt(avg((y - intercept - slope * x) ** 2) FILTER (test)) AS test_rmse,
    sqrt(avg((y - x) ** 2) FILTER (test)) AS baseline_rmse
FROM examples LEFT JOIN models USING (region)
GROUP BY region, intercept, slope
