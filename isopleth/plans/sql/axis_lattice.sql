-- uses: axes
SELECT grid_id, axis, coordinate, dense_index,
    try_cast(round((coordinate - coordinates.low) / spacing) AS BIGINT) AS lattice_index, lattice_size, spacing
FROM coordinates LEFT JOIN regular_axes USING (grid_id, axis)
