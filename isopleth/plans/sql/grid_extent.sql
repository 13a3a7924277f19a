-- uses: extents
SELECT grid_id, edges.south, edges.north, edges.west, edges.east, edges.projectable, y_south, y_north, x_west, x_east
FROM edges LEFT JOIN rasters USING (grid_id)
