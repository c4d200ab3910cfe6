SELECT rental_id, seconds AS duration, bike_id, started AS start_date, start_station_id, start_station_name,
    ended AS end_date, end_station_id, end_station_name
FROM parsed_hires
WHERE seconds IS NOT NULL
