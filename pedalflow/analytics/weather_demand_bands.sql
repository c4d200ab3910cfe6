SELECT (floor(tavg / 5) * 5)::INTEGER AS temp_band,
    CASE WHEN prcp < 1 THEN 'dry' WHEN prcp < 5 THEN 'light' ELSE 'heavy' END AS rain_band,
    count(DISTINCT ds) AS day_count, count(rental_id) AS hire_count,
    count(rental_id) / count(DISTINCT ds) AS hires_per_day, avg(duration) AS mean_duration
FROM dated_trips JOIN weather_days USING (ds)
WHERE tavg IS NOT NULL AND prcp IS NOT NULL
GROUP BY ALL
