-- uses: axes
SELECT grid_id, axis, value_count, spacing,
    value_count > 1 AND max(abs(low + dense_index * spacing - coordinate)) <= least(3.1e-5, 0.005 * spacing) AS is_even
FROM (SELECT *, (high - low) / nullif(value_count - 1, 0) AS spacing FROM coordinates)
GROUP BY grid_id, axis, value_count, spacing
