WITH raw AS (
    SELECT source_file, count(*) AS raw_rows,
        count(*) FILTER ((start_station_id IN (SELECT id FROM stations)
            AND end_station_id IN (SELECT id FROM stations)) IS NOT TRUE) AS dropped_rows
    FROM hires GROUP BY source_file
),
stored AS (
    SELECT source_file, count(*) AS trips,
        count(*) FILTER (start_date IS NULL) AS undated,
        count(*) FILTER (start_date IS NOT NULL AND ds IS NULL) AS no_weather,
        count(*) FILTER (ds IS NOT NULL AND rental_id IS NULL) AS no_id
    FROM trips LEFT JOIN weather_days ON ds = start_date::DATE GROUP BY ALL
),
counted AS (SELECT source_file, sum(hire_count)::BIGINT AS counted FROM daily GROUP BY ALL)
SELECT source_file, raw_rows, dropped_rows, coalesce(trips, 0) - raw_rows + dropped_rows AS extra_rows,
    coalesce(trips, 0) AS trip_rows, coalesce(undated, 0) AS undated_rows,
    coalesce(no_weather, 0) AS no_weather_rows, coalesce(no_id, 0) AS no_id_rows,
    coalesce(counted, 0) AS daily_hires
FROM raw LEFT JOIN stored USING (source_file) LEFT JOIN counted USING (source_file)
