SELECT start_station_id, ds, is_future, coalesce(prcp, 0) AS prcp, coalesce(tavg, 0) AS tavg,
    (ds IN (SELECT holiday_date FROM bank_holidays))::INTEGER AS holiday
FROM prediction_dates LEFT JOIN weather_days USING (ds)
