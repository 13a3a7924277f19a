SELECT region, datadate, datatime, validitydate, validitytime, perturbationnumber, latitude, longitude, value,
    longitude - 360 * floor((longitude + 180) / 360) AS wrapped_longitude
FROM hourly_forecasts
WHERE latitude BETWEEN 34 AND 72 AND wrapped_longitude BETWEEN -25 AND 60
