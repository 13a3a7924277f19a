seasonal_slots AS (
    SELECT lead::INTEGER AS lead,
        'met/source=archive/system=51/product=seasonal-monthly-mean/param=2t/date=DATE/fcmonth=0' || lead
            || '/forecast.grib' AS key_form
    FROM range(1, 7) slots(lead)
)
