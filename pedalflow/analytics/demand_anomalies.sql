SELECT start_station_id, ds, y, list_avg(earlier) AS expected,
    (y - expected) / list_stddev_samp(earlier) AS z_score
FROM (
    SELECT *, list(y) OVER (
        PARTITION BY start_station_id, isodow(ds) ORDER BY ds ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS earlier
    FROM station_series
)
WHERE len(earlier) = 12 AND list_min(earlier) < list_max(earlier) AND round(abs(z_score), 6) > 3
