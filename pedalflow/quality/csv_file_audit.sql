SELECT h.object_name, h.object_version,
    CASE WHEN names IS NULL THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN names <> [lower(r) FOR r IN required] THEN 'other_layout' ELSE 'ok' END AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    count(line_no) AS records,
    count(*) FILTER (len(fields) < len(names)) AS short_records,
    count(*) FILTER (len(fields) > len(names)) AS long_records
FROM upload_headers h
LEFT JOIN upload_lines l ON l.object_name = h.object_name AND l.object_version = h.object_version AND line_no > 1
GROUP BY h.object_name, h.object_version, names, missing, required
