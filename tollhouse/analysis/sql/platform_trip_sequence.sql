-- January's trips numbered per platform.
SELECT * EXCLUDE (pickup_date), row_number() OVER (
    PARTITION BY platform_code
    ORDER BY pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare, service
) AS rn
FROM month_of_trips
