last_writes AS (
    SELECT bucket, object_key, content,
        's3://' || bucket || '/' || object_key AS source_uri,
        octet_length(content) AS size_bytes,
        sha256(content) AS checksum,
        content[:4] = 'GRIB'::BLOB AS starts_ok,
        starts_ok AND content[-4:] = '7777'::BLOB AS intact
    FROM lake_writes
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY written_at DESC, write_id DESC) = 1
),
objects AS (SELECT * FROM last_writes WHERE content IS NOT NULL)
