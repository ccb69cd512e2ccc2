-- Exact wait percentiles per day and hour.
SELECT pickup_date AS service_date, pickup_hour, min(fee_era) AS fee_era, platform_code, min(platform) AS platform,
       crz_segment, count(*) AS trips, count(valid_wait) AS trips_with_valid_wait,
       count(wait_min) - count(valid_wait) AS negative_waits_excluded,
       quantile_disc(valid_wait, 0.5) AS p50_wait_min, quantile_disc(valid_wait, 0.9) AS p90_wait_min
FROM ride_hail_waits
GROUP BY pickup_date, pickup_hour, platform_code, crz_segment
