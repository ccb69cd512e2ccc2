-- Ride-hail fares and pay per platform, zone segment and era.
SELECT platform, crz_segment, fee_era, trips, fares / trips AS avg_passenger_fare, pay / trips AS avg_driver_pay,
       if(abs(fares) > 1e-9, round(pay / fares, 3), NULL) AS driver_share
FROM (
    SELECT platform, crz_segment, fee_era, count(*) AS trips, fsum(passenger_fare) AS fares, fsum(driver_pay) AS pay
    FROM trip_segments
    WHERE service = 'hvfhv'
    GROUP BY 1, 2, 3
)
