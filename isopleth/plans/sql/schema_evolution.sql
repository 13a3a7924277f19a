SELECT *, NULL::INTEGER AS datatime, NULL::INTEGER AS validitytime FROM seasonal_forecasts
