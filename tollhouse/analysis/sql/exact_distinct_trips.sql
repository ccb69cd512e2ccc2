-- The true number of distinct keys per file and per service.
SELECT service, source_file, count(*) AS bronze_rows,
       count(DISTINCT (platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare))
           AS distinct_trips
FROM conform_trips
GROUP BY service, ROLLUP (source_file)
