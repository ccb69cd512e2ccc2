-- The keys and dates of January's trips.
SELECT service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare, pickup_date
FROM silver_trips
WHERE period = '2025-01'
