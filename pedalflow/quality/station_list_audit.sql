SELECT id, listings, positions, coalesce(uses, 0) AS hire_rows,
    CASE WHEN positions > 1 THEN 'conflicting' WHEN listings > 1 THEN 'repeated'
        WHEN positions = 0 THEN 'no_position' WHEN uses IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM (
    SELECT id, count(*) AS listings,
        count(DISTINCT (north, east)) FILTER (north IS NOT NULL AND east IS NOT NULL) AS positions
    FROM parsed_stations WHERE id IS NOT NULL GROUP BY id
)
LEFT JOIN (
    SELECT id, count(*) AS uses
    FROM (SELECT unnest(list_distinct([start_station_id, end_station_id])) AS id FROM hires) GROUP BY id
) USING (id)
