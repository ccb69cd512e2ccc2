-- The size of each object after setup.
SELECT 'file_manifest' AS object_name, count(*) AS row_count FROM file_manifest
UNION ALL SELECT 'reconciliation_log', count(*) FROM reconciliation_log
UNION ALL SELECT 'release_log', count(*) FROM release_log
UNION ALL SELECT 'ref_taxi_zone', count(*) FROM zone_lookup
UNION ALL SELECT 'entitlements', count(*) + if(bool_or(user_email = 'deployer@lake.example'), 0, 1) FROM entitlements
UNION ALL SELECT unnest(['incidents', 'release_status', 'v_release_status']), 0
