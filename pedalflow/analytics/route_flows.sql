WITH spots AS (SELECT DISTINCT location, radians(north) AS north, radians(east) AS east FROM parsed_stations)
SELECT start_station_id, end_station_id, hire_count, median_duration,
    2 * 6371 * asin(sqrt(
        sin((e.north - s.north) / 2) ** 2 + cos(s.north) * cos(e.north) * sin((e.east - s.east) / 2) ** 2
    )) AS distance_km
FROM (
    SELECT start_station_id, end_station_id, count(rental_id) AS hire_count,
        median(duration::DOUBLE) AS median_duration, max(start_location) AS origin, max(end_location) AS destination
    FROM trips GROUP BY ALL
)
LEFT JOIN spots s ON s.location = origin
LEFT JOIN spots e ON e.location = destination
