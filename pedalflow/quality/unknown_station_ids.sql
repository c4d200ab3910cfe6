WITH ends AS (
    SELECT start_station_id AS station_id, start_station_name AS name, true AS is_start, started FROM parsed_hires
    UNION ALL
    SELECT end_station_id, end_station_name, false, started FROM parsed_hires
)
SELECT station_id, max(name) AS station_name,
    count(*) FILTER (is_start) AS start_rows, count(*) FILTER (NOT is_start) AS end_rows,
    min(started)::DATE AS first_day, max(started)::DATE AS last_day,
    (SELECT max(id) FROM stations
        WHERE id = ltrim(regexp_replace(trim(station_id, ' '), '\.0$', ''), '0')) AS likely_id
FROM ends ANTI JOIN stations ON id = station_id
WHERE station_id IS NOT NULL
GROUP BY station_id
