WITH latest AS (
    SELECT attributes.object_id AS source_file, attributes.event_type AS kind
    FROM upload_events WHERE attributes.event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE')
    QUALIFY object_version = max(object_version) OVER (PARTITION BY attributes.object_id)
),
files AS (
    SELECT source_file,
        CASE WHEN count(kind) = 0 THEN 'unknown' WHEN bool_or(kind = 'OBJECT_DELETE') THEN 'deleted'
            ELSE 'present' END AS status
    FROM (SELECT DISTINCT source_file FROM hires) LEFT JOIN latest USING (source_file) GROUP BY source_file
),
judged AS (
    SELECT source_file, start_date::DATE AS ds,
        status = 'deleted'
            AND (rental_id IS NULL OR bool_and(status = 'deleted') OVER (PARTITION BY rental_id)) AS is_lost
    FROM trips JOIN files USING (source_file)
)
SELECT source_file, status, count(is_lost) AS trip_rows, count(*) FILTER (is_lost) AS lost_rows,
    min(ds) FILTER (is_lost) AS first_lost_day, max(ds) FILTER (is_lost) AS last_lost_day
FROM files LEFT JOIN judged USING (source_file)
GROUP BY ALL
