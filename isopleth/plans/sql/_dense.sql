-- uses: verdicts
sound AS (SELECT * FROM rasters WHERE grid_id IN (SELECT grid_id FROM verdicts WHERE status = 'ok')),
observed AS (
    SELECT grid_id, instant, number::FLOAT AS value,
        round((lat - lat0) / dy) AS lattice_row, round((signed - lon0) / dx) AS lattice_col
    FROM cells JOIN sound USING (grid_id)
),
dense AS (
    SELECT grid_id, (dense_rank() OVER (PARTITION BY grid_id ORDER BY instant) - 1)::INTEGER AS frame,
        places.lattice_row::INTEGER AS lattice_row, places.lattice_col::INTEGER AS lattice_col,
        instant AS valid_time, value
    FROM (
        SELECT *, unnest(range(lattice_cols)) AS lattice_col FROM (
            SELECT grid_id, instant, lattice_cols, unnest(range(lattice_rows)) AS lattice_row
            FROM sound JOIN (SELECT DISTINCT grid_id, instant FROM observed) USING (grid_id)
        )
    ) places
    LEFT JOIN observed USING (grid_id, instant, lattice_row, lattice_col)
)
