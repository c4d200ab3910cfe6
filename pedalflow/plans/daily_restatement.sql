WITH versions AS (
    SELECT started::DATE AS start_date, start_station_id, coalesce(seconds, 0) AS seconds,
        1 = row_number() OVER (PARTITION BY rental_id ORDER BY source_file, started DESC NULLS LAST,
            h.seconds DESC NULLS LAST, start_station_id DESC NULLS LAST) AS is_first,
        1 = row_number() OVER (PARTITION BY rental_id ORDER BY source_file DESC, started DESC NULLS LAST,
            h.seconds DESC NULLS LAST, start_station_id DESC NULLS LAST) AS is_last
    FROM parsed_hires h
    WHERE rental_id IS NOT NULL
)
SELECT start_date, start_station_id,
    count(*) FILTER (is_first) AS old_count, count(*) FILTER (is_last) AS new_count,
    sum(if(is_first, seconds, 0))::BIGINT AS old_duration, sum(if(is_last, seconds, 0))::BIGINT AS new_duration
FROM versions
WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY ALL
HAVING old_count <> new_count OR old_duration <> new_duration
