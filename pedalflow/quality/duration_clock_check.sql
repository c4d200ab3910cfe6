SELECT source_file,
    CASE WHEN 1970 IN (year(started), year(ended)) OR abs(elapsed) > 366 * 86400 THEN 'clock_fault'
        WHEN elapsed IS NULL OR (seconds IS NULL AND elapsed < 0) THEN 'unverifiable'
        WHEN seconds IS NULL THEN 'recoverable'
        WHEN abs(seconds - elapsed) <= 59 THEN 'consistent'
        WHEN abs(seconds - elapsed) BETWEEN 3541 AND 3659 THEN 'clock_change'
        ELSE 'conflicting' END AS finding,
    count(*) AS raw_rows, if(finding = 'clock_fault', NULL, sum(seconds - elapsed))::BIGINT AS excess_seconds
FROM (SELECT *, date_diff('second', started, ended) AS elapsed FROM parsed_hires)
GROUP BY source_file, finding
