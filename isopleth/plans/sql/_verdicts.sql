-- uses: extents
verdicts AS (
    SELECT tallies.*, CASE
        WHEN bad_times > 0 THEN 'bad_time'
        WHEN bad_latitudes > 0 THEN 'bad_latitude'
        WHEN bad_longitudes > 0 THEN 'bad_longitude'
        WHEN distinct_cells < row_count THEN 'duplicate'
        WHEN edges.grid_id IS NULL THEN 'irregular'
        WHEN edges.west < -180 OR edges.east > 180 THEN 'antimeridian'
        WHEN rasters.grid_id IS NULL THEN 'mercator_limit'
        WHEN size_mib IS NULL OR size_mib > 64 THEN 'too_large'
        WHEN junk_readings > 0 THEN 'bad_number'
        WHEN all_missing THEN 'no_values'
        WHEN overflows THEN 'overflow'
        ELSE 'ok' END AS status
    FROM (
        SELECT grid_id, count(*) AS row_count, count(*) - count(instant) AS bad_times,
            count(*) FILTER (NOT lat_ok) AS bad_latitudes, count(*) FILTER (NOT lon_ok) AS bad_longitudes,
            count(*) FILTER (value_state = 'junk') AS junk_readings, count(number) AS finite_readings,
            count(DISTINCT (instant, lat, signed)) AS distinct_cells,
            bool_and(value_state = 'missing') AS all_missing, bool_or(value_state = 'overflow') AS overflows
        FROM cells GROUP BY grid_id
    ) tallies
    LEFT JOIN edges ON edges.grid_id = tallies.grid_id
    LEFT JOIN rasters ON rasters.grid_id = tallies.grid_id
)
