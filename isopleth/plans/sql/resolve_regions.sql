WITH meant AS (
    SELECT grid_id, [
        CASE lower(trim(name, E' \t\r\n')) WHEN 'us48' THEN 'us48' WHEN 'conus' THEN 'us48' WHEN 'europe' THEN 'europe'
            WHEN 'euro' THEN 'euro' WHEN 'western_europe' THEN 'euro' ELSE '?' END
        FOR name IN coalesce(regions, [])
    ] AS names, [if(name = 'euro', 'europe', name) FOR name IN names] AS stored
    FROM map_requests
), once AS (
    SELECT grid_id, NOT list_contains(names, '?') AS known,
        [name FOR name, i IN names IF list_position(names, name) = i] AS named,
        [name FOR name, i IN stored IF list_position(stored, name) = i] AS tiled
    FROM meant
)
SELECT grid_id, known,
    CASE WHEN named = [] THEN ['land'] WHEN known THEN named END AS footprints,
    CASE WHEN known THEN tiled END AS tiles,
    CASE WHEN named = [] THEN 'weather' WHEN known THEN array_to_string(named, '-') END AS output_name
FROM once
