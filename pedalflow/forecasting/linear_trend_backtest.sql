WITH lines AS (
    SELECT start_station_id, count(*) AS train_days, max(ds) AS last_ds,
        regr_intercept(y, ds - DATE '2022-01-01') AS intercept, regr_slope(y, ds - DATE '2022-01-01') AS slope
    FROM training GROUP BY ALL HAVING train_days >= 2
),
predictions AS (
    SELECT l.*, y, intercept + slope * (ds - DATE '2022-01-01') AS line, if(abs(line) <= 1e-9, 0, line) AS yhat
    FROM lines l
    LEFT JOIN station_series s ON s.start_station_id = l.start_station_id AND ds - last_ds BETWEEN 1 AND 250
)
SELECT start_station_id, train_days, intercept, slope, count(y) AS scored_days,
    100 * avg(if(y = yhat, 0, abs(y - yhat) / ((abs(y) + abs(yhat)) / 2))) AS smape,
    sqrt(avg((y - yhat) ** 2)) AS rmse
FROM predictions
GROUP BY ALL
