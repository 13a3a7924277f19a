SELECT bucket, object_key, region,
    CASE regexp_extract(object_key, '(?s)^(.*?)/[^/]*date', 1)
        WHEN 'met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=pf/param=2t' THEN 'hourly'
        WHEN 'met/source=archive/system=51/product=seasonal-monthly-mean/param=2t' THEN 'seasonal' END AS dataset,
    try_cast(regexp_extract('/' || object_key || '/', '/fcmonth=([0-9]+)/', 1) AS INTEGER) AS fcmonth,
    's3://' || bucket || '/' || object_key AS source_uri,
    regexp_replace(source_uri, '(/param=[^/]+/)', '\1region=' || region || '/') AS db_path,
    regexp_matches(source_uri, '/param=[^/]+/') AS region_safe
FROM (SELECT DISTINCT bucket, object_key, unnest(['us48', 'europe']) AS region FROM lake_writes)
