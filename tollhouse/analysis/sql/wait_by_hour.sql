-- The 90th percentile wait by hour around the toll zone.
SELECT pickup_hour, platform_code, platform, fee_era,
       platform || if(fee_era = 'toll', ' - after', ' - before') AS series, round(p90_wait_min, 2) AS p90_wait_min
FROM gold_wait_era
WHERE crz_segment = 'touches_zone' AND pickup_hour IS NOT NULL
