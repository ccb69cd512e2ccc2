-- Fees, fares and pay per month, era, platform and zone segment.
SELECT period, fee_era, service, platform_code, min(platform) AS platform, crz_segment, count(*) AS trips,
       count(*) FILTER (cbd_congestion_fee > 0) AS trips_with_fee,
       (round(1e5 * trips_with_fee / trips) / 1e5)::DECIMAL(6, 5) AS share_with_fee,
       fsum(cbd_congestion_fee) AS total_cbd_fee,
       mean(cbd_congestion_fee) FILTER (cbd_congestion_fee > 0) AS avg_fee_when_charged,
       fsum(passenger_fare) AS total_passenger_fare, mean(passenger_fare) AS avg_passenger_fare,
       fsum(driver_pay) AS total_driver_pay,
       if(abs(total_passenger_fare) > 1e-9, total_driver_pay / total_passenger_fare, NULL) AS avg_driver_share
FROM trip_segments
GROUP BY period, fee_era, service, platform_code, crz_segment
