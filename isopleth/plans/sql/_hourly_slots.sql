hourly_slots AS (
    SELECT forecast_type, cycle::INTEGER AS cycle,
        'met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=' || forecast_type
            || '/param=2t/date=DATE/cycle=' || cycle || '/steps=024-048-072/forecast.grib2' AS key_form
    FROM (VALUES ('pf', '00'), ('pf', '12'), ('cf', '00'), ('cf', '12')) slots(forecast_type, cycle)
)
