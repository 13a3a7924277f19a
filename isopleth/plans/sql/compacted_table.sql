SELECT * FROM hourly_forecasts
