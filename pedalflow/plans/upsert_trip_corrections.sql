SELECT rental_id, seconds AS duration, bike_id, started AS start_date, start_station_id,
    ended AS end_date, end_station_id, source_file
FROM parsed_hires
WHERE rental_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY rental_id
    ORDER BY source_file DESC, ended DESC NULLS LAST, started DESC NULLS LAST, seconds DESC NULLS LAST,
        bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST)
