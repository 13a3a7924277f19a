"""DataFrame transformations for forecast files, forecast rows, grids and maps."""
