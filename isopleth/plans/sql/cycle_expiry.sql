SELECT * FROM hourly_forecasts own WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT region, datadate, datatime, validitydate, validitytime FROM hourly_forecasts) newer
    WHERE own.region IN ('us48', 'europe') AND own.datadate < 20260315
        AND newer.region = own.region AND newer.validitydate = own.validitydate
        AND coalesce(newer.validitytime, 0) = coalesce(own.validitytime, 0)
        AND (newer.datadate > own.datadate
            OR newer.datadate = own.datadate AND coalesce(newer.datatime, 0) > coalesce(own.datatime, 0))
)
