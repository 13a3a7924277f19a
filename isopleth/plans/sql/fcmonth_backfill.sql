SELECT * REPLACE (coalesce(
    fcmonth,
    try_cast(regexp_extract('/' || source_uri || '/', '/fcmonth=([0-9]+)/', 1) AS INTEGER),
    try_cast(regexp_extract('/' || db_path || '/', '/fcmonth=([0-9]+)/', 1) AS INTEGER)
) AS fcmonth)
FROM seasonal_forecasts
