-- January's trips numbered per platform and day.
SELECT *, row_number() OVER (
    PARTITION BY pickup_date, platform_code
    ORDER BY pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare, service
) AS rn
FROM month_of_trips
