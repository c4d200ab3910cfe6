SELECT start_station_id, count(*) AS frame_rows, max(ds) AS last_ds, max(ds) - min(ds) + 1 - count(*) AS skipped_days,
    count(*) - count(w.prcp) AS missing_prcp, count(*) - count(w.tavg) AS missing_tavg,
    count(*) FILTER (is_future AND y IS NULL) AS missing_actuals
FROM prediction_dates
LEFT JOIN weather_days w USING (ds)
LEFT JOIN station_series USING (start_station_id, ds)
GROUP BY start_station_id
