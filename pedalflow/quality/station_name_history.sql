WITH sightings AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name, started AS seen FROM parsed_hires
    UNION ALL
    SELECT end_station_id, end_station_name, ended FROM parsed_hires
)
SELECT station_id, station_name, count(*) AS sightings, min(seen) AS first_seen, max(seen) AS last_seen,
    1 = row_number() OVER (PARTITION BY station_id ORDER BY max(seen) DESC, station_name DESC) AS is_latest,
    1 = row_number() OVER (PARTITION BY station_id ORDER BY station_name DESC) AS is_greatest
FROM sightings
WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND seen IS NOT NULL
GROUP BY station_id, station_name
