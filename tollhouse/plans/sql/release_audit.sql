-- Each run's gate, by its own checks, beside the releases logged for it.
SELECT run_id, checks, gate, count(notes) AS releases, max(certified_at) AS certified_at,
       CASE WHEN releases = 0 THEN if(gate = 'pass', 'never_certified', 'consistent')
            WHEN checks = 0 THEN 'certified_without_checks'
            WHEN gate = 'fail' THEN 'certified_despite_gate'
            ELSE if(releases = 1, 'consistent', 'certified_repeatedly') END AS finding
FROM (
    SELECT run_id, count(status) AS checks,
           if(bool_and(status = 'OK') AND 50 * sum(quarantined_rows) <= greatest(sum(bronze_rows), 1), 'pass', 'fail')
               AS gate
    FROM (FROM reconciliation_log UNION ALL BY NAME SELECT run_id FROM release_log)
    GROUP BY 1
)
LEFT JOIN release_log USING (run_id)
GROUP BY 1, 2, 3
