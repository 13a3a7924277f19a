-- uses: grid_units
SELECT grid_id, unit, label_count FROM grid_units
