-- uses: dense
WITH pixel_rows AS (
    SELECT *, degrees(atan(sinh((y_south + (pixel_row + 0.5) * (y_north - y_south) / raster_rows) / 6378137))) AS centre
    FROM (SELECT *, unnest(range(raster_rows)) AS pixel_row FROM sound)
), nearest AS (
    SELECT grid_id, pixel_row, first(candidate ORDER BY abs(lat0 + candidate * dy - centre), candidate) AS lattice_row
    FROM (SELECT *, unnest(range(lattice_rows)) AS candidate FROM pixel_rows)
    GROUP BY grid_id, pixel_row
)
SELECT grid_id, frame, pixel_row::INTEGER AS pixel_row, lattice_col AS pixel_col, dense.lattice_row AS source_row, value
FROM dense JOIN nearest USING (grid_id, lattice_row)
