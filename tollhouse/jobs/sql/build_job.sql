-- The checks of one build, with its gate and the releases afterwards.
SELECT *, (SELECT count(*) FROM release_log) + if(gate = 'pass', 1, 0) AS certified_releases
FROM (
    SELECT 'run_1' AS run_id, *,
           if(bool_and(status = 'OK') OVER () AND (FROM misplaced_zones) = 0
              AND 50 * sum(quarantined_rows) OVER () <= greatest(sum(bronze_rows) OVER (), 1), 'pass', 'fail') AS gate
    FROM reconcile_periods
    WHERE file_period IN (SELECT file_period FROM periods_to_process)
)
