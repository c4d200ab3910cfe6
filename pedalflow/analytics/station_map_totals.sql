WITH points AS (
    SELECT start_station_id, max(start_station_name) AS start_station_name,
        regexp_extract(max(start_location), '(?s)^(.*?), (.*)$', ['north', 'east']) AS spot,
        sum(hire_count)::BIGINT AS hire_count, sum(total_duration)::BIGINT AS total_duration,
        count(DISTINCT start_date) AS active_days
    FROM daily GROUP BY start_station_id
)
SELECT start_station_id, start_station_name,
    CASE WHEN regexp_full_match(spot.north, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(spot.north AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(spot.east, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(spot.east AS DOUBLE) END AS longitude,
    hire_count, total_duration, active_days, hire_count / nullif(sum(hire_count) OVER (), 0) AS hire_share
FROM points
