SELECT migrated.*, ledger.checksum AS ledger_checksum
FROM (
    SELECT * REPLACE (
        if(source_uri IS NOT NULL AND db_path IS NULL, 'us48', region) AS region,
        coalesce(db_path, regexp_replace(source_uri, '(/param=[^/]+/)', '\1region=us48/')) AS db_path
    ) FROM seasonal_forecasts
) migrated
LEFT JOIN seasonal_ledger ledger ON db_path = regexp_replace(ledger.source_uri, '(/param=[^/]+/)', '\1region=us48/')
