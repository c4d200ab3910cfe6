SELECT upload_trips.*
FROM upload_trips
JOIN (
    SELECT object_name, max(object_version) AS object_version
    FROM upload_headers WHERE starts_with(object_name, 'hires/') AND len(missing) = 0 GROUP BY ALL
) USING (object_name, object_version)
