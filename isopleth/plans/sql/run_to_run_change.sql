-- uses: hourly
WITH ranked AS (
    SELECT *, datadate::BIGINT * 10000 + coalesce(datatime, 0) AS cycle,
        dense_rank() OVER (PARTITION BY region, valid_time ORDER BY datadate DESC, coalesce(datatime, 0) DESC) AS age
    FROM hourly
    WHERE region IN ('us48', 'europe') AND datadate IS NOT NULL AND valid_time IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY region, valid_time, datadate, coalesce(datatime, 0) ORDER BY perturbationnumber NULLS LAST
    ) = 1
), means AS (
    SELECT region, valid_time, latitude, signed, cycle, age, avg(kelvin) AS mean
    FROM ranked WHERE mappable AND kelvin IS NOT NULL GROUP BY ALL
)
SELECT region, valid_time, latitude, signed AS longitude, later.cycle AS new_cycle, earlier.cycle AS old_cycle,
    later.mean - earlier.mean AS change_k, change_k * 1.8 AS change_f
FROM means later JOIN means earlier USING (region, valid_time, latitude, signed)
WHERE later.age = 1 AND earlier.age = 2
