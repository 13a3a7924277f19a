-- uses: hourly
SELECT datadate, clock AS datatime, valid_time, latitude, signed AS longitude,
    count(*)::INTEGER AS members, avg(member_value) AS mean_k, stddev_samp(member_value) AS spread_k
FROM (
    SELECT datadate, coalesce(datatime, 0) AS clock, valid_time, latitude, signed, perturbationnumber,
        avg(kelvin) AS member_value
    FROM hourly
    WHERE datadate IS NOT NULL AND valid_time IS NOT NULL AND mappable AND kelvin IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
