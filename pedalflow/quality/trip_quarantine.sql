SELECT * FROM (
    SELECT * EXCLUDE (seconds, started, ended), concat_ws(',',
        if(rental_id IS NULL, 'no_rental_id', NULL),
        if(seconds IS NULL, 'bad_duration', NULL),
        if(started IS NULL, 'bad_start', NULL),
        if(ended IS NULL, 'bad_end', NULL),
        if(EXISTS (FROM stations WHERE id = start_station_id), NULL, 'unknown_start_station'),
        if(EXISTS (FROM stations WHERE id = end_station_id), NULL, 'unknown_end_station'),
        if(started IS NULL OR started::DATE IN (SELECT ds FROM weather_days), NULL, 'no_weather')) AS reasons
    FROM parsed_hires
)
WHERE reasons <> ''
