-- uses: last_writes
hourly_loads AS (
    SELECT source_uri, region, checksum,
        regexp_replace(source_uri, '(/param=[^/]+/)', '\1region=' || region || '/') AS db_path
    FROM (SELECT *, unnest(['us48', 'europe']) AS region FROM objects)
    WHERE starts_with(object_key, 'met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=pf/param=2t/')
        AND (object_key ILIKE '%.grib' OR object_key ILIKE '%.grib2')
)
