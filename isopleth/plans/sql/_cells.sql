cells AS (
    SELECT grid_id, valid_time AS time_text, lat, lon,
        regexp_replace(
            trim(valid_time, E' \t\r\n'), '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\1-\2 \4'
        ) AS iso,
        regexp_extract(
            iso,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
        ) AS parts,
        rtrim(parts['day'] || ' ' || parts['clock'] || parts['seconds']) AS wall_clock,
        if(iso LIKE '0000%', NULL, try_cast(wall_clock AS TIMESTAMP))
            - to_hours(coalesce(try_cast(parts['sign'] || parts['hours'] AS INTEGER), 0))
            - to_minutes(coalesce(try_cast(parts['sign'] || parts['minutes'] AS INTEGER), 0)) AS instant,
        if(lon >= 180, lon - 360, lon) AS signed,
        coalesce(abs(lat) <= 85.0511287798066e0, false) AS lat_ok,
        coalesce(lon >= -180 AND lon < 360, false) AS lon_ok,
        coalesce(trim(reading, E' \t\r\n'), '') AS bare,
        CASE WHEN regexp_full_match(bare, '(?i)([+-]?(nan|inf|infinity))?') THEN 'missing'
             WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'junk'
             WHEN abs(try_cast(bare AS DOUBLE)) <= 3.4028234663852886e38 THEN 'finite'
             ELSE 'overflow' END AS value_state,
        if(value_state = 'finite', try_cast(bare AS DOUBLE), NULL) AS number
    FROM grid_cells
)
