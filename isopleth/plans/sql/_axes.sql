-- uses: cells
coordinates AS (
    SELECT *, row_number() OVER ascending - 1 AS dense_index,
        coordinate - lag(coordinate) OVER ascending AS gap,
        min(coordinate) OVER whole AS low, max(coordinate) OVER whole AS high, count(*) OVER whole AS value_count
    FROM (
        SELECT grid_id, 'latitude' AS axis, lat AS coordinate FROM cells WHERE lat_ok AND lon_ok
        UNION SELECT grid_id, 'longitude', signed FROM cells WHERE lat_ok AND lon_ok
    )
    WINDOW whole AS (PARTITION BY grid_id, axis), ascending AS (PARTITION BY grid_id, axis ORDER BY coordinate)
),
regular_axes AS (
    SELECT grid_id, axis, low, high, spacing, try_cast(steps AS BIGINT) + 1 AS lattice_size
    FROM (
        SELECT *, round_even((high - low) / min(gap) OVER (PARTITION BY grid_id, axis), 0) AS steps,
            (high - low) / steps AS spacing
        FROM coordinates
    )
    WHERE steps < 2 ** 63
    GROUP BY ALL
    HAVING max(abs(low + round((coordinate - low) / spacing) * spacing - coordinate)) <= least(3.1e-5, 0.005 * spacing)
)
