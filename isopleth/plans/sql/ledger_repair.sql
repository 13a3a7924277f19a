SELECT db_path, checksum FROM hourly_ledger SEMI JOIN hourly_forecasts USING (db_path)
