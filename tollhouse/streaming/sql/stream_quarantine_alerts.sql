-- Each file's quarantine rate.
SELECT service, source_file, count(*) AS bronze_rows, count(*) FILTER (len(quarantine_reasons) > 0) AS quarantined_rows,
       100 * quarantined_rows / bronze_rows AS quarantine_pct, 50 * quarantined_rows > bronze_rows AS over_limit,
       max(pickup_ts) FILTER (len(quarantine_reasons) = 0) AS latest_valid_pickup
FROM judged_trips
GROUP BY 1, 2
