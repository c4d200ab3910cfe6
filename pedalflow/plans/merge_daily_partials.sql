SELECT ds AS start_date, start_station_id, max(start_station_name) AS start_station_name,
    max(start_location) AS start_location, sum(duration)::BIGINT AS total_duration, count(rental_id) AS hire_count,
    max(tavg)::FLOAT AS tavg, max(prcp)::FLOAT AS prcp, count(DISTINCT source_file) AS files
FROM dated_trips JOIN weather_days USING (ds)
GROUP BY ds, start_station_id
