-- uses: cells
SELECT grid_id, (row_number() OVER (PARTITION BY grid_id ORDER BY instant) - 1)::INTEGER AS step,
    (count(*) OVER (PARTITION BY grid_id))::INTEGER AS step_count, instant AS valid_time,
    strftime(instant, '%d %b · ') || CASE instant
        WHEN date_trunc('hour', instant) THEN strftime(instant, '%HZ')
        WHEN date_trunc('minute', instant) THEN strftime(instant, '%H:%MZ')
        WHEN date_trunc('second', instant) THEN strftime(instant, '%H:%M:%SZ')
        ELSE strftime(instant, '%H:%M:%S.%fZ') END AS label
FROM (SELECT DISTINCT grid_id, instant FROM cells WHERE instant IS NOT NULL)
QUALIFY step IN (0, step_count // 2, step_count - 1)
