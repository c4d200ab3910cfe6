SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (VALUES ('total_duration'), ('hire_count'), ('tavg'), ('prcp')) names(column_name)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(['total_duration', 'hire_count', 'tavg', 'prcp'])::DOUBLE FROM daily)
    ON COLUMNS(*) INTO NAME column_name VALUE v
) USING (column_name)
GROUP BY column_name
