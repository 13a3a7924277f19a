SELECT shape_id, preset, name, count(*) OVER (PARTITION BY preset) AS preset_count,
    preset = 'europe' OR preset_count = 49 AS count_ok
FROM (
    SELECT *, 'us48' AS preset FROM boundary_shapes
    WHERE layer = 'state' AND regexp_full_match(statefp, '[0-9]+') AND try_cast(statefp AS HUGEINT) <= 56
        AND coalesce(stusps, '') NOT IN ('AK', 'HI')
    UNION ALL
    SELECT *, 'europe' FROM boundary_shapes
    WHERE layer = 'country' AND (continent = 'Europe' OR adm0_a3 IN ('TUR', 'CYP', 'CYN', 'ESB', 'WSB'))
)
