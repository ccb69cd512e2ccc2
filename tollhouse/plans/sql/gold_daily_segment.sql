-- Daily figures per service, platform and zone segment.
SELECT pickup_date AS service_date, min(period) AS period, min(fee_era) AS fee_era, service, platform_code,
       min(platform) AS platform, crz_segment, count(*) AS trips,
       fsum(passenger_fare) AS total_passenger_fare, mean(tips) AS avg_tips,
       mean(passenger_fare) AS avg_passenger_fare, fsum(driver_pay) AS total_driver_pay,
       count(*) FILTER (cbd_congestion_fee > 0) AS trips_with_fee, fsum(cbd_congestion_fee) AS total_cbd_fee
FROM trip_segments
GROUP BY pickup_date, service, platform_code, crz_segment
