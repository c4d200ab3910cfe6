SELECT ds AS start_date, start_station_id, start_station_name, start_location, total_duration, hire_count,
    tavg::FLOAT AS tavg, tmin, tmax, prcp::FLOAT AS prcp, wspd
FROM (
    SELECT ds, start_station_id, max(start_station_name) AS start_station_name,
        max(start_location) AS start_location, sum(duration)::BIGINT AS total_duration,
        count(rental_id) AS hire_count
    FROM dated_trips GROUP BY ALL
) JOIN parsed_weather USING (ds)
