SELECT period, start_station_id, count(rental_id) AS hire_count, sum(duration)::BIGINT AS total_duration,
    avg(duration) AS mean_duration, count(DISTINCT bike_id) AS bike_count
FROM (SELECT *, unnest([strftime(ds, '%Y-%m'), strftime(ds, '%Y'), 'all']) AS period FROM dated_trips)
GROUP BY GROUPING SETS ((period, start_station_id), (period))
