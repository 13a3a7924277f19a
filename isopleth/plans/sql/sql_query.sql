SELECT * FROM seasonal_forecasts WHERE region = 'us48'
