-- The quality gate for each logged run, without the wording of its reasons.
SELECT run_id, count(status) AS checks, count(*) FILTER (status <> 'OK') AS mismatches,
       round(1e5 * ifnull(sum(quarantined_rows), 0) / greatest(sum(bronze_rows), 1)) / 1e3 AS quarantine_pct,
       (FROM misplaced_zones) AS bad_zones,
       if(checks > 0 AND mismatches = 0 AND (FROM misplaced_zones) = 0
          AND 50 * sum(quarantined_rows) <= greatest(sum(bronze_rows), 1), 'pass', 'fail') AS gate
FROM (FROM reconciliation_log UNION ALL BY NAME SELECT run_id FROM release_log)
GROUP BY 1
