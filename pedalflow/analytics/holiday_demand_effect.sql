SELECT h.start_station_id, h.ds, holiday_name, h.y, count(o.y) AS comparison_days, avg(o.y) AS usual_y,
    h.y / nullif(avg(o.y), 0) AS ratio
FROM station_series h
JOIN bank_holidays ON holiday_date = h.ds
LEFT JOIN (FROM station_series WHERE holiday = 0) o
    ON o.start_station_id = h.start_station_id AND abs(o.ds - h.ds) IN (7, 14)
GROUP BY h.start_station_id, h.ds, holiday_name, h.y
