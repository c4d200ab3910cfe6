SELECT coalesce(strftime(start_date, '%Y-%m'), 'unknown') AS start_month, count(*) AS trip_rows,
    count(*) FILTER (source_file = (SELECT max(source_file) FROM hires)) AS added_rows,
    sum(duration)::BIGINT AS total_duration
FROM trips
GROUP BY start_month
