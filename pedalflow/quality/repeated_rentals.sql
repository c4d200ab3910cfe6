SELECT rental_id, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT [duration, bike_id, end_date, end_station_id, end_station_name,
        start_date, start_station_id, start_station_name]) AS versions,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM hires
WHERE rental_id IS NOT NULL
GROUP BY rental_id
HAVING copies > 1
