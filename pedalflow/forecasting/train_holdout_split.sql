SELECT start_station_id, ds::VARCHAR AS ds, split,
    (row_number() OVER (PARTITION BY start_station_id ORDER BY ds))::INTEGER AS row_no, y, prcp, tavg, holiday
FROM (
    SELECT *, 'train' AS split FROM training
    UNION ALL
    SELECT *, 'holdout' FROM station_series WHERE ds >= DATE '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY ds) <= 250
)
