-- uses: extents
SELECT grid_id, frames, lattice_rows, lattice_cols, raster_rows, size_mib,
    coalesce(size_mib <= 64, false) AS within_budget
FROM rasters
