-- uses: hourly_loads
SELECT db_path, loads.checksum IS NOT NULL AS in_lake, ledger.checksum IS NOT NULL AS in_ledger,
    loads.checksum = ledger.checksum AS checksum_matches, coalesce(stored_rows, 0) AS row_count
FROM hourly_loads loads
FULL JOIN hourly_ledger ledger USING (db_path)
FULL JOIN (SELECT db_path, count(*) AS stored_rows FROM hourly_forecasts GROUP BY db_path) USING (db_path)
WHERE db_path IS NOT NULL
