SELECT start_date::DATE AS start_date, start_station_id, max(start_station_name) AS start_station_name,
    max(start_location) AS start_location, sum(duration)::BIGINT AS total_duration, count(rental_id) AS hire_count
FROM trips
GROUP BY ALL
