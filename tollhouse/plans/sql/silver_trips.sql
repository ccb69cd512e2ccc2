-- The first valid copy of each trip.
SELECT DISTINCT ON (service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare) *
FROM silver_clean_stream
ORDER BY source_file, request_ts, trip_time_s, tips, driver_pay, cbd_congestion_fee
