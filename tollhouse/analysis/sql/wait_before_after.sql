-- Wait percentiles over each whole era.
SELECT platform_code, platform, crz_segment, fee_era, trips, negative_waits_excluded,
       round(COLUMNS('p.0_wait_min'), 2) AS '\0'
FROM gold_wait_era
WHERE pickup_hour IS NULL
