SELECT s.start_station_id, count(*) AS scored_days, count(*) FILTER (y = 0 AND yhat = 0) AS zero_pairs,
    100 * avg(if(y = yhat, 0, abs(y - yhat) / ((abs(y) + abs(yhat)) / 2))) AS smape,
    avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ** 2)) AS rmse
FROM station_series s
JOIN (SELECT start_station_id, isodow(ds) AS day_of_week, avg(y) AS yhat FROM training GROUP BY ALL) m
    ON m.start_station_id = s.start_station_id AND day_of_week = isodow(ds)
WHERE ds BETWEEN DATE '2022-01-01' AND DATE '2022-09-07'
GROUP BY ALL
