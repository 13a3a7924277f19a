SELECT * FROM hourly_forecasts WHERE (region = 'europe' AND datadate < 20260301) IS NOT TRUE
