-- Quarantined rows per combination of broken rules.
SELECT service, array_to_string(quarantine_reasons, ' + ') AS broken_rules, count(*) AS quarantined_rows,
       count(DISTINCT source_file) AS files, fsum(passenger_fare) AS total_passenger_fare
FROM silver_quarantine_stream
GROUP BY 1, 2
