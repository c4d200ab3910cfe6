WITH rides AS (
    SELECT DISTINCT bike_id, started, ended, start_station_id, end_station_id
    FROM parsed_hires
    WHERE bike_id IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
        AND start_station_id IN (SELECT id FROM stations) AND end_station_id IN (SELECT id FROM stations)
)
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS moves, count(DISTINCT bike_id) AS bike_count,
    sum(greatest(date_diff('minute', docked, started), 0))::BIGINT AS total_gap_minutes
FROM (
    SELECT *, lag(end_station_id) OVER bike AS from_station_id, lag(ended) OVER bike AS docked
    FROM rides WINDOW bike AS (PARTITION BY bike_id ORDER BY started, ended, start_station_id, end_station_id)
)
WHERE from_station_id <> start_station_id
GROUP BY ALL
