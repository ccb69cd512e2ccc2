-- Registered against loaded rows per dataset and month.
WITH months AS (
    SELECT dataset, file_period, sum(expected_rows)::BIGINT AS expected_rows,
           list(ifnull(unpacked_file, landed_file)) AS files
    FROM (FROM file_manifest UNION ALL BY NAME FROM register_files)
    WHERE dataset IN ('fhvhv', 'yellow')
    GROUP BY 1, 2
)
SELECT months.dataset, file_period, expected_rows, ifnull(sum(all_rows), 0)::BIGINT AS bronze_rows,
       ifnull(sum(all_rows - bad_rows), 0)::BIGINT AS silver_rows, ifnull(sum(bad_rows), 0)::BIGINT AS quarantined_rows,
       if(bronze_rows = expected_rows, 'OK', 'MISMATCH') AS status
FROM months LEFT JOIN landed_files AS landed ON landed.dataset = months.dataset AND source_file IN files
GROUP BY 1, 2, 3
