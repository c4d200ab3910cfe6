WITH stored AS (SELECT source_file AS object_name FROM hires UNION SELECT object_name FROM hire_files)
SELECT object_name,
    CASE WHEN count(message_id) = 0 THEN 'unannounced' WHEN object_name NOT IN (FROM stored) THEN 'no_data'
        WHEN count(message_id) > 1 THEN 'repeated' ELSE 'ok' END AS status,
    count(message_id) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT object_version) AS uploads, max(publish_time) AS last_published
FROM (FROM stored FULL JOIN announcements USING (object_name))
WHERE starts_with(object_name, 'hires/')
GROUP BY object_name
