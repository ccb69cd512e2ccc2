-- Each landed trip file with its rows, and its month if it has a monthly file's name.
SELECT if(service = 'hvfhv', 'fhvhv', service) AS dataset, service, source_file,
       if(source_file SIMILAR TO dataset || '_tripdata_\d{4}-\d\d\.parquet', source_file[-15:-9], NULL) AS named_month,
       count(*) AS all_rows, count(*) FILTER (len(quarantine_reasons) > 0) AS bad_rows,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM judged_trips
GROUP BY service, source_file
