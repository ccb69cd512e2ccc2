-- What moves in each file when trips may last 30 seconds but cover only 100 miles.
WITH rejudged AS (
    SELECT *, len(quarantine_reasons) = 0 AS was_valid,
           (dropoff_ts > pickup_ts AND trip_time_s BETWEEN 30 AND 21600 AND trip_miles BETWEEN 0 AND 100) IS TRUE
               AS is_valid
    FROM judged_trips
), kept AS (
    SELECT DISTINCT ON (
        service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare
    ) *
    FROM rejudged
    WHERE is_valid
    ORDER BY source_file
)
SELECT service, source_file, count(*) AS bronze_rows, count(*) FILTER (NOT was_valid) AS quarantined_before,
       count(*) FILTER (NOT is_valid) AS quarantined_after,
       count(*) FILTER (is_valid AND NOT was_valid) AS readmitted_rows,
       ifnull(min(earlier), 0) AS trips_before, ifnull(min(later), 0) AS trips_after,
       ifnull(min(in_study), 0) AS gold_trips
FROM rejudged
LEFT JOIN (
    SELECT service, source_file, count(*) AS earlier FROM silver_trips GROUP BY 1, 2
) USING (service, source_file)
LEFT JOIN (SELECT service, source_file, count(*) AS later FROM kept GROUP BY 1, 2) USING (service, source_file)
LEFT JOIN (
    SELECT service, count(*) AS in_study FROM kept WHERE period BETWEEN '2024-11' AND '2025-02' GROUP BY 1
) USING (service)
GROUP BY 1, 2
