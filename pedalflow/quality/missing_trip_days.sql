SELECT gap.ds, count(y) AS comparison_days, avg(y) AS usual_hires
FROM (FROM weather_days ANTI JOIN city_series USING (ds)) gap
LEFT JOIN city_series known ON abs(known.ds - gap.ds) IN (7, 14)
WHERE gap.ds BETWEEN (SELECT min(ds) FROM city_series) AND (SELECT max(ds) FROM city_series)
GROUP BY gap.ds
