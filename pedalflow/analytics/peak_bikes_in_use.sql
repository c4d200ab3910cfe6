WITH minutes AS (
    SELECT moment, count(*) AS under_way
    FROM (
        SELECT unnest(range(started, ended, INTERVAL 1 MINUTE)) AS moment
        FROM (SELECT DISTINCT rental_id, started, ended FROM parsed_hires)
        WHERE ended > started AND ended <= started + INTERVAL 7 DAY
    ) GROUP BY moment
)
SELECT moment::DATE AS ride_date, max(under_way) AS peak_rides,
    first(moment ORDER BY under_way DESC, moment) AS peak_time, sum(under_way)::BIGINT AS ride_minutes
FROM minutes
GROUP BY ride_date
