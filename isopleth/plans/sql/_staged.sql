staged AS (
    SELECT staged_path,
        octet_length(content) AS size_bytes,
        content[:4] = 'GRIB'::BLOB AS starts_ok,
        starts_ok AND content[-4:] = '7777'::BLOB AS intact
    FROM staged_files
)
