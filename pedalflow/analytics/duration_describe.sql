SELECT start_station_id, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT start_station_id, duration::DOUBLE AS v FROM trips)
GROUP BY start_station_id
