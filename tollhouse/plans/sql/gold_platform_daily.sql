-- Daily ride-hail figures per platform and zone segment.
SELECT * EXCLUDE (fares), if(abs(fares) > 1e-9, total_driver_pay / fares, NULL) AS avg_driver_share
FROM (
    SELECT pickup_date AS service_date, platform_code, min(platform) AS platform, crz_segment,
           min(fee_era) AS fee_era, count(*) AS trips, mean(passenger_fare) AS avg_passenger_fare,
           mean(wait_min) FILTER (wait_min >= 0) AS avg_wait_min,
           fsum(driver_pay) AS total_driver_pay, fsum(passenger_fare) AS fares
    FROM trip_segments
    WHERE service = 'hvfhv'
    GROUP BY pickup_date, platform_code, crz_segment
)
