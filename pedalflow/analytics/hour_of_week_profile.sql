SELECT *, hire_count / sum(hire_count) OVER (PARTITION BY start_station_id) AS station_share,
    1 = row_number() OVER (
        PARTITION BY start_station_id ORDER BY hire_count DESC, day_of_week, hour_of_day) AS is_peak
FROM (
    SELECT start_station_id, isodow(start_date)::INTEGER AS day_of_week,
        hour(start_date)::INTEGER AS hour_of_day, count(*) AS hire_count
    FROM dated_trips WHERE rental_id IS NOT NULL GROUP BY ALL
)
