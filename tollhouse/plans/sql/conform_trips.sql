-- Every delivered row of both services in the common schema.
SELECT *,
       pickup_ts::DATE AS pickup_date,
       hour(pickup_ts)::INTEGER AS pickup_hour,
       strftime(pickup_ts, '%Y-%m') AS period,
       CASE WHEN pickup_ts >= TIMESTAMP '2025-01-05' THEN 'toll' ELSE 'pre_toll' END AS fee_era,
       date_sub('second', request_ts, pickup_ts) / 60 AS wait_min
FROM (
    SELECT 'hvfhv' AS service, hvfhs_license_num AS platform_code,
           CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                                  WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS platform,
           request_datetime AS request_ts, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts,
           pulocationid AS pu_zone_id, dolocationid AS do_zone_id, trip_miles, trip_time AS trip_time_s,
           base_passenger_fare AS passenger_fare, tips, driver_pay,
           ifnull(cbd_congestion_fee, 0) AS cbd_congestion_fee, source_file
    FROM hvfhv_trips
    UNION ALL
    SELECT 'yellow', 'YELLOW', 'Yellow taxi', NULL, tpep_pickup_datetime, tpep_dropoff_datetime,
           pulocationid, dolocationid, trip_distance, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime),
           fare_amount, tip_amount, NULL, ifnull(cbd_congestion_fee, 0), source_file
    FROM yellow_trips
)
