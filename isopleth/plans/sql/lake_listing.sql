-- uses: last_writes
SELECT dataset, bucket, object_key, size_bytes,
    object_key ILIKE '%.grib' OR object_key ILIKE '%.grib2' AS is_forecast_file,
    [part[6:] FOR part IN string_split(object_key, '/') IF starts_with(part, 'date=')][1] AS run_date,
    [part[7:] FOR part IN string_split(object_key, '/') IF starts_with(part, 'cycle=')][1] AS cycle
FROM objects JOIN (VALUES
    ('hourly', 'met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=pf/param=2t/'),
    ('seasonal', 'met/source=archive/system=51/product=seasonal-monthly-mean/param=2t/')
) datasets(dataset, key_prefix) ON starts_with(object_key, key_prefix)
