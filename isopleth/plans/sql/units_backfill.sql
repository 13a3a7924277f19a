SELECT * REPLACE (
    coalesce(units, if(db_path IS NOT NULL AND min(units) OVER own = max(units) OVER own, min(units) OVER own, NULL))
    AS units)
FROM hourly_forecasts WINDOW own AS (PARTITION BY db_path)
