-- uses: last_writes
SELECT * FROM hourly_forecasts ANTI JOIN (
    SELECT regexp_replace(source_uri, '(/param=[^/]+/)', '\1region=' || region || '/') AS db_path
    FROM (SELECT source_uri, unnest(['us48', 'europe']) AS region FROM last_writes WHERE content IS NULL)
) USING (db_path)
