SELECT ds AS start_date,
    CASE coalesce(weather_rows, 0) WHEN 0 THEN 'missing' WHEN 1 THEN 'incomplete' ELSE 'repeated' END AS problem,
    coalesce(weather_rows, 0) AS weather_rows,
    count(rental_id) AS hire_count, count(DISTINCT start_station_id) AS station_count
FROM dated_trips LEFT JOIN weather_days w USING (ds)
WHERE w.weather_rows IS DISTINCT FROM 1 OR prcp IS NULL OR tavg IS NULL
GROUP BY ALL
