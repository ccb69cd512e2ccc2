-- Exact wait percentiles per era. Each trip counts once in its hour and once in all hours.
SELECT fee_era, if(slot IS NULL, 'all_hours', 'by_hour') AS hour_scope, slot AS pickup_hour, platform_code,
       min(platform) AS platform, crz_segment, count(*) AS trips, count(valid_wait) AS trips_with_valid_wait,
       count(wait_min) - count(valid_wait) AS negative_waits_excluded,
       quantile_disc(valid_wait, 0.5) AS p50_wait_min, quantile_disc(valid_wait, 0.9) AS p90_wait_min
FROM (SELECT *, unnest([pickup_hour, NULL]) AS slot FROM ride_hail_waits)
GROUP BY fee_era, slot, platform_code, crz_segment
