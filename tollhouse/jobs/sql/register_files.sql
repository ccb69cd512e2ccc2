-- Manifest entries for the monthly files that have none.
SELECT dataset, source_file AS landed_file, NULL::VARCHAR AS unpacked_file, named_month AS file_period,
       all_rows AS expected_rows
FROM landed_files
WHERE named_month IS NOT NULL AND source_file NOT IN (SELECT landed_file FROM file_manifest)
