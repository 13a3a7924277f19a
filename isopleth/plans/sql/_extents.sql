-- uses: axes
edges AS (
    SELECT grid_id, y.low AS lat0, y.spacing AS dy, y.lattice_size AS lattice_rows,
        x.low AS lon0, x.spacing AS dx, x.lattice_size AS lattice_cols,
        lat0 - dy / 2 AS south, y.high + dy / 2 AS north, lon0 - dx / 2 AS west, x.high + dx / 2 AS east,
        west >= -180 AND east <= 180 AND south >= -85.0511287798066e0 AND north <= 85.0511287798066e0 AS projectable
    FROM regular_axes y JOIN regular_axes x USING (grid_id)
    WHERE y.axis = 'latitude' AND x.axis = 'longitude'
),
rasters AS (
    SELECT *, 6378137 * asinh(tan(radians(south))) AS y_south, 6378137 * asinh(tan(radians(north))) AS y_north,
        6378137 * radians(west) AS x_west, 6378137 * radians(east) AS x_east,
        abs(lat0 + dy * greatest(0, least(lattice_rows - 1, round(-lat0 / dy)))) AS lowest,
        6378137 * asinh(tan(radians(lowest + dy / 2))) - 6378137 * asinh(tan(radians(lowest - dy / 2))) AS row_height,
        try_cast(ceil((y_north - y_south) / row_height) AS BIGINT) AS raster_rows,
        4e0 * lattice_cols * (frames * 1e0 * lattice_rows + (frames + 1e0) * raster_rows) / 2 ** 20 AS size_mib
    FROM edges
    JOIN (SELECT grid_id, count(DISTINCT instant) AS frames FROM cells WHERE lat_ok AND lon_ok GROUP BY ALL)
        USING (grid_id)
    WHERE projectable
)
