WITH months AS (
    SELECT date_trunc('month', ds) AS first_day, start_station_id, count(*) AS hires
    FROM dated_trips WHERE rental_id IS NOT NULL GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS start_month,
    (row_number() OVER (PARTITION BY m.first_day ORDER BY m.hires DESC, m.start_station_id))::INTEGER AS place,
    m.start_station_id, m.hires AS hire_count, coalesce(ago.hires, 0) AS year_ago_count,
    (m.hires - ago.hires) / ago.hires AS growth
FROM months m
LEFT JOIN months ago ON ago.start_station_id = m.start_station_id AND ago.first_day = m.first_day - INTERVAL 1 YEAR
QUALIFY place <= 10
