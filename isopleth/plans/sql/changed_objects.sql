-- uses: hourly_loads
SELECT source_uri, region, db_path, loads.checksum, ledger.checksum AS ledger_checksum,
    if(ledger.checksum IS NULL, 'new', 'changed') AS reason
FROM hourly_loads loads LEFT JOIN hourly_ledger ledger USING (db_path)
WHERE loads.checksum IS DISTINCT FROM ledger.checksum
