-- The figures of a build whose gate is made to fail, without the wording of its reason.
SELECT run_id, count(*) AS checks, count(*) FILTER (status <> 'OK') AS mismatches,
       round(1e5 * sum(quarantined_rows) / greatest(sum(bronze_rows), 1)) / 1e3 AS quarantine_pct,
       (SELECT count(*) FROM release_log) AS certified_releases
FROM build_job
GROUP BY 1
