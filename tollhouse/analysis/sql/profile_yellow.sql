-- Rates of refunds, zero distances, short trips and missing fields in raw street-hail trips.
SELECT count(*) AS total_rows,
       round(1e5 * count(*) FILTER (fare_amount < 0) / nullif(total_rows, 0)) / 1e3 AS pct_negative_fare,
       round(1e5 * count(*) FILTER (trip_distance = 0) / nullif(total_rows, 0)) / 1e3 AS pct_zero_distance,
       round(1e5 * count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 1 MINUTE)
             / nullif(total_rows, 0)) / 1e3 AS pct_under_60s,
       round(1e5 * count(*) FILTER (pulocationid IN (264, 265)) / nullif(total_rows, 0)) / 1e3 AS pct_unknown_pu_zone,
       round(1e5 * (total_rows - count(passenger_count)) / nullif(total_rows, 0)) / 1e3 AS pct_null_passengers
FROM yellow_trips
