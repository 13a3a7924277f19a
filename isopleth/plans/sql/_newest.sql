-- uses: labelled
newest AS (
    SELECT *, rank() OVER (PARTITION BY region ORDER BY datadate DESC NULLS LAST, datatime DESC) = 1 AS is_latest
    FROM labelled
    QUALIFY rank() OVER (
        PARTITION BY region, validitydate, validitytime
        ORDER BY datadate DESC NULLS LAST, datatime DESC, perturbationnumber NULLS LAST
    ) = 1
)
