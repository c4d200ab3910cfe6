WITH present AS (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE source_file)) FROM trips)
    ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE present
),
lost AS (
    UNPIVOT (
        SELECT count(duration) FILTER (seconds IS NULL) AS duration,
            count(start_date) FILTER (started IS NULL) AS start_date,
            count(end_date) FILTER (ended IS NULL) AS end_date
        FROM parsed_hires JOIN stations s ON s.id = start_station_id JOIN stations e ON e.id = end_station_id
    ) ON COLUMNS(*) INTO NAME column_name VALUE lost
)
SELECT column_name, total_rows, total_rows - present AS missing, coalesce(lost, 0) AS unreadable,
    missing / nullif(total_rows, 0) AS missing_share
FROM present LEFT JOIN lost USING (column_name)
