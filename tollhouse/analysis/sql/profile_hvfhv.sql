-- Rates of nulls and implausible values in raw ride-hail trips.
SELECT count(*) AS total_rows,
       round(1e5 * (total_rows - count(request_datetime)) / nullif(total_rows, 0)) / 1e3 AS pct_null_request,
       round(1e5 * (total_rows - count(on_scene_datetime)) / nullif(total_rows, 0)) / 1e3 AS pct_null_on_scene,
       round(1e5 * count(*) FILTER (trip_time < 60) / nullif(total_rows, 0)) / 1e3 AS pct_under_60s,
       round(1e6 * count(*) FILTER (trip_time > 21600) / nullif(total_rows, 0)) / 1e4 AS pct_over_6h,
       round(1e6 * count(*) FILTER (trip_miles > 200) / nullif(total_rows, 0)) / 1e4 AS pct_over_200mi,
       round(1e6 * count(*) FILTER (pickup_datetime >= dropoff_datetime) / nullif(total_rows, 0)) / 1e4
           AS pct_dropoff_not_after_pickup,
       round(1e6 * count(*) FILTER (base_passenger_fare < 0) / nullif(total_rows, 0)) / 1e4 AS pct_negative_fare,
       round(1e6 * count(*) FILTER (request_datetime > pickup_datetime) / nullif(total_rows, 0)) / 1e4
           AS pct_negative_wait,
       round(1e5 * count(*) FILTER ([pulocationid, dolocationid] && [264, 265]) / nullif(total_rows, 0)) / 1e3
           AS pct_unknown_zone
FROM hvfhv_trips
