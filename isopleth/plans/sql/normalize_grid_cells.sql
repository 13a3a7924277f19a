-- uses: cells
SELECT grid_id, instant AS valid_time, lat AS latitude, signed AS longitude, number::FLOAT AS value, value_state
FROM cells
