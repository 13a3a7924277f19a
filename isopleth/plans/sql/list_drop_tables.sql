SELECT 'hourly_forecasts' AS table_name, 0 AS list_position, count(*) AS row_count FROM hourly_forecasts
UNION ALL SELECT 'hourly_ledger', 1, count(*) FROM hourly_ledger
UNION ALL SELECT 'seasonal_ledger', 2, count(*) FROM seasonal_ledger
