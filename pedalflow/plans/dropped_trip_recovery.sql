WITH repairs AS (
    SELECT used, is_listed, if(is_listed, used, ltrim(regexp_replace(trim(used, ' '), '\.0$', ''), '0')) AS id
    FROM (
        SELECT used, used IN (SELECT id FROM stations WHERE id IS NOT NULL) AS is_listed
        FROM (SELECT start_station_id AS used FROM hires UNION SELECT end_station_id FROM hires)
    )
),
spots AS (SELECT used, is_listed, id, location FROM repairs JOIN parsed_stations USING (id))
SELECT rental_id, seconds AS duration, bike_id,
    started AS start_date, s.id AS start_station_id, start_station_name, s.location AS start_location,
    ended AS end_date, e.id AS end_station_id, end_station_name, e.location AS end_location, source_file,
    s.used AS raw_start_station_id, e.used AS raw_end_station_id
FROM parsed_hires h JOIN spots s ON s.used = h.start_station_id JOIN spots e ON e.used = h.end_station_id
WHERE NOT (s.is_listed AND e.is_listed)
