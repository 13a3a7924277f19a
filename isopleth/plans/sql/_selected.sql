-- uses: hourly
selected AS (
    SELECT * FROM (
        SELECT *, nullif(trim(units, E' \t\r\n'), '') AS label,
            rank() OVER (
                PARTITION BY tile ORDER BY datadate DESC NULLS LAST, coalesce(datatime, 0) DESC
            ) = 1 AS is_latest
        FROM (SELECT *, if(region IN ('us48', 'europe'), region, in_window) AS tile FROM hourly)
        QUALIFY rank() OVER (
            PARTITION BY tile, validitydate, coalesce(validitytime, 0)
            ORDER BY datadate DESC NULLS LAST, coalesce(datatime, 0) DESC, perturbationnumber NULLS LAST
        ) = 1
    ) WHERE in_window IS NOT NULL
)
