WITH events AS (
    SELECT start_station_id AS station_id, start_date AS moment, -1 AS change FROM trips
    UNION ALL
    SELECT end_station_id, end_date, 1 FROM trips
)
SELECT station_id, moment::DATE AS flow_date,
    count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
    sum(change)::BIGINT AS net_flow,
    greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM (SELECT *, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM events)
WHERE moment IS NOT NULL
GROUP BY ALL
