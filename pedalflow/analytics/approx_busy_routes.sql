SELECT start_station_id, end_station_id, count(*) AS trip_estimate, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips
GROUP BY start_station_id, end_station_id
QUALIFY trip_estimate * 5000 >= total_trips
