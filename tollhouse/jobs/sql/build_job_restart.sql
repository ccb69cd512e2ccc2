-- Three runs: one that stops, one that carries its months over, and one for whatever still doesn't balance.
WITH unproven AS (
    (SELECT dataset, file_period FROM file_manifest UNION SELECT dataset, file_period FROM register_files)
    EXCEPT
    SELECT dataset, file_period FROM reconciliation_log WHERE status = 'OK'
), chosen AS (
    SELECT 'run_2' AS run_id, file_period FROM unproven
    UNION
    SELECT 'run_3', file_period
    FROM (FROM unproven EXCEPT SELECT dataset, file_period FROM reconcile_periods WHERE status = 'OK')
)
SELECT 'run_1' AS run_id, (SELECT count(*) FROM register_files) AS files_registered,
       (SELECT count(*) FROM periods_to_process) AS periods_chosen, 0::BIGINT AS checks,
       (SELECT count(*) FROM hvfhv_trips) AS bronze_rows, 0::BIGINT AS silver_trips, 'stopped' AS outcome
UNION ALL
SELECT run_id, 0, count(DISTINCT file_period), count(status),
       (SELECT count(*) FROM conform_trips WHERE service = 'hvfhv' OR EXISTS (FROM unproven)),
       (SELECT count(*) FROM silver_trips WHERE EXISTS (FROM unproven)),
       CASE WHEN count(file_period) = 0 THEN 'skipped'
            WHEN bool_and(status = 'OK') AND (FROM misplaced_zones) = 0
                 AND 50 * sum(quarantined_rows) <= greatest(sum(bronze_rows), 1) THEN 'pass'
            ELSE 'fail' END
FROM (VALUES ('run_2'), ('run_3')) AS runs (run_id)
LEFT JOIN chosen USING (run_id)
LEFT JOIN reconcile_periods USING (file_period)
GROUP BY run_id
