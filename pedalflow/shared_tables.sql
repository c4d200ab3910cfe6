-- Tables that the SQL checks share, in DuckDB's dialect: typed inputs, trips, daily rows and demand series.
parsed_hires AS (
    SELECT *,
        CASE WHEN regexp_full_match(duration, ' *[+-]?[0-9]+(\.[0-9]*)? *')
            THEN try_cast(regexp_extract(duration, '[+-]?[0-9]+') AS INTEGER) END AS seconds,
        CASE WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS started,
        CASE WHEN regexp_full_match(end_date, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(end_date, '%d/%m/%Y %H:%M') END AS ended
    FROM hires
),
parsed_stations AS (
    SELECT *, latitude || ', ' || longitude AS location,
        CASE WHEN regexp_full_match(latitude, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(latitude AS DOUBLE) END AS north,
        CASE WHEN regexp_full_match(longitude, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(longitude AS DOUBLE) END AS east
    FROM stations
),
parsed_weather AS (
    SELECT
        CASE WHEN regexp_full_match("date", '\d{4}-\d\d-\d\d') THEN try_cast("date" AS DATE) END AS ds,
        CASE WHEN regexp_full_match(tavg, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(tavg AS DOUBLE) END AS tavg,
        CASE WHEN regexp_full_match(prcp, ' *[+-]?[0-9]+(\.[0-9]*)? *') THEN try_cast(prcp AS DOUBLE) END AS prcp,
        tmin, tmax, wspd
    FROM weather
),
weather_days AS (
    SELECT ds, max(prcp) AS prcp, max(tavg) AS tavg, count(*) AS weather_rows
    FROM parsed_weather WHERE ds IS NOT NULL GROUP BY ds
),
trips AS (
    SELECT rental_id, seconds AS duration, bike_id,
        started AS start_date, start_station_id, start_station_name, s.location AS start_location,
        ended AS end_date, end_station_id, end_station_name, e.location AS end_location, source_file
    FROM parsed_hires
    JOIN parsed_stations s ON s.id = start_station_id
    JOIN parsed_stations e ON e.id = end_station_id
),
dated_trips AS (SELECT *, start_date::DATE AS ds FROM trips WHERE start_date IS NOT NULL),
daily AS (
    SELECT ds AS start_date, start_station_id, start_station_name, start_location, total_duration, hire_count,
        tavg::FLOAT AS tavg, tmin, tmax, prcp::FLOAT AS prcp, wspd, source_file
    FROM (
        SELECT source_file, ds, start_station_id,
            max(start_station_name) AS start_station_name, max(start_location) AS start_location,
            sum(duration)::BIGINT AS total_duration, count(rental_id) AS hire_count
        FROM dated_trips GROUP BY ALL
    ) JOIN parsed_weather USING (ds)
),
conditions AS (
    SELECT ds, coalesce(prcp, 0) AS prcp, coalesce(tavg, 0) AS tavg,
        (ds IN (SELECT holiday_date FROM bank_holidays))::INTEGER AS holiday
    FROM weather_days
),
station_counts AS (
    SELECT start_station_id, ds, count(rental_id) AS y FROM dated_trips JOIN weather_days USING (ds) GROUP BY ALL
),
city_series AS (
    SELECT ds, sum(y)::BIGINT AS y, prcp, tavg, holiday FROM station_counts JOIN conditions USING (ds) GROUP BY ALL
),
station_series AS (
    SELECT start_station_id, ds, coalesce(y, 0) AS y, prcp, tavg, holiday
    FROM (SELECT start_station_id, min(ds) AS first_ds, max(ds) AS last_ds FROM station_counts GROUP BY ALL)
    JOIN conditions ON ds BETWEEN first_ds AND last_ds
    LEFT JOIN station_counts USING (start_station_id, ds)
),
training AS (SELECT * FROM station_series WHERE ds < DATE '2022-01-01'),
prediction_dates AS (
    SELECT start_station_id, ds, false AS is_future FROM training
    UNION ALL
    SELECT start_station_id, max(ds) + unnest(range(1, 251))::INTEGER, true FROM training GROUP BY start_station_id
),
announcements AS (
    SELECT attributes.object_id AS object_name, attributes.bucket_id AS bucket_id, * EXCLUDE (attributes)
    FROM upload_events WHERE attributes.event_type = 'OBJECT_FINALIZE'
),
upload_lines AS (
    SELECT object_name, object_version, line_no,
        [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT object_name, object_version, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT object_name, object_version,
                [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF l <> ''] AS lines
            FROM hire_files
        )
    )
),
upload_headers AS (
    SELECT *, [list_position(names, lower(r)) FOR r IN required] AS positions,
        [r FOR r IN required IF list_position(names, lower(r)) IS NULL] AS missing
    FROM (
        SELECT object_name, object_version, [coalesce(lower(f), '') FOR f IN fields] AS names,
            ['Rental Id', 'Duration', 'Bike Id', 'End Date', 'EndStation Id', 'EndStation Name',
                'Start Date', 'StartStation Id', 'StartStation Name'] AS required
        FROM hire_files LEFT JOIN (FROM upload_lines WHERE line_no = 1) USING (object_name, object_version)
    )
),
upload_records AS (
    SELECT object_name, object_version,
        fields[positions[1]] AS rental_id, fields[positions[2]] AS duration, fields[positions[3]] AS bike_id,
        fields[positions[4]] AS end_date, fields[positions[5]] AS end_station_id,
        fields[positions[6]] AS end_station_name, fields[positions[7]] AS start_date,
        fields[positions[8]] AS start_station_id, fields[positions[9]] AS start_station_name
    FROM upload_lines JOIN upload_headers USING (object_name, object_version)
    WHERE line_no > 1 AND len(missing) = 0
),
upload_trips AS (
    SELECT rental_id,
        CASE WHEN regexp_full_match(duration, ' *[+-]?[0-9]+(\.[0-9]*)? *')
            THEN try_cast(regexp_extract(duration, '[+-]?[0-9]+') AS INTEGER) END AS duration,
        bike_id,
        CASE WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS start_date,
        start_station_id, start_station_name, s.location AS start_location,
        CASE WHEN regexp_full_match(end_date, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(end_date, '%d/%m/%Y %H:%M') END AS end_date,
        end_station_id, end_station_name, e.location AS end_location, object_name, object_version
    FROM upload_records
    JOIN parsed_stations s ON s.id = start_station_id
    JOIN parsed_stations e ON e.id = end_station_id
)
