-- Repeated trips, and the spread of the amounts among their copies.
SELECT service, count(*) AS trips, count(*) FILTER (copies > 1) AS repeated_trips,
       count(*) FILTER (variants > 1) AS conflicting_trips,
       max(copies) AS most_copies, ifnull(fsum(tip_spread), 0) AS tips_at_stake,
       ifnull(fsum(pay_spread), 0) AS driver_pay_at_stake, fsum(fee_spread) AS cbd_congestion_fee_at_stake
FROM (
    SELECT service, count(*) AS copies, count(DISTINCT (tips, driver_pay, cbd_congestion_fee)) AS variants,
           max(ifnull(tips, 0)) - min(ifnull(tips, 0)) AS tip_spread,
           max(ifnull(driver_pay, 0)) - min(ifnull(driver_pay, 0)) AS pay_spread,
           max(cbd_congestion_fee) - min(cbd_congestion_fee) AS fee_spread
    FROM silver_clean_stream
    GROUP BY service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare
)
GROUP BY 1
