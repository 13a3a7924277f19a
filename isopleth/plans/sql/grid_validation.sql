-- uses: verdicts
SELECT grid_id, status, row_count, bad_times, bad_latitudes, bad_longitudes, junk_readings, finite_readings
FROM verdicts
