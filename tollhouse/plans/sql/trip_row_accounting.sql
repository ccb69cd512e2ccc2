-- What became of each file's rows.
SELECT service, source_file,
       count(*) FILTER (fate IN ('valid', 'invalid')) AS bronze_rows,
       count(*) FILTER (fate = 'invalid') AS quarantined_rows,
       count(*) FILTER (fate = 'valid') - count(*) FILTER (fate IN ('study', 'other')) AS duplicate_rows,
       count(*) FILTER (fate = 'other') AS outside_study_rows,
       count(*) FILTER (fate = 'study') AS study_rows
FROM (
    SELECT service, source_file, if(len(quarantine_reasons) = 0, 'valid', 'invalid') AS fate FROM judged_trips
    UNION ALL
    SELECT service, source_file, if(period BETWEEN '2024-11' AND '2025-02', 'study', 'other') FROM silver_trips
)
GROUP BY 1, 2
