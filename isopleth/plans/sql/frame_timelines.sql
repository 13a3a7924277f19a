-- uses: selected
WITH times AS (
    SELECT valid_time, count(*) AS all_rows, count(*) FILTER (is_latest) AS latest_rows,
        count(DISTINCT is_latest) = 2 AS mixed,
        (row_number() OVER (ORDER BY valid_time) - 1)::INTEGER AS history_frame,
        (count(*) OVER () + row_number() OVER (PARTITION BY mixed ORDER BY valid_time) - 1)::INTEGER AS extra_frame
    FROM selected
    WHERE valid_time IS NOT NULL AND mappable
    GROUP BY valid_time
)
SELECT 'history' AS timeline, history_frame AS step, history_frame AS frame, valid_time, mixed, all_rows AS row_count
FROM times
UNION ALL
SELECT 'latest', (row_number() OVER (ORDER BY valid_time) - 1)::INTEGER, if(mixed, extra_frame, history_frame),
    valid_time, mixed, latest_rows
FROM times WHERE latest_rows > 0
