SELECT start_station_id, ds AS start_date,
    (row_number() OVER (PARTITION BY start_station_id ORDER BY ds DESC))::INTEGER AS recency,
    count(rental_id) AS hire_count, sum(duration)::BIGINT AS total_duration,
    (max(ds) OVER () - ds)::INTEGER AS days_behind
FROM dated_trips
GROUP BY start_station_id, ds
QUALIFY recency <= 5
