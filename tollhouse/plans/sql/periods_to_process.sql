-- The months of new files, and registered months that never reconciled.
SELECT file_period, if(file_period IN (SELECT file_period FROM register_files), 'new', 'carried_over') AS reason,
       count(*) OVER () AS n_new
FROM (
    SELECT file_period FROM register_files
    UNION
    SELECT file_period
    FROM (
        SELECT dataset, file_period FROM file_manifest
        EXCEPT
        SELECT dataset, file_period FROM reconciliation_log WHERE status = 'OK'
    )
)
ORDER BY 1
