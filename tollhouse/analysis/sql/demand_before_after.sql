-- Trips per day before and after.
SELECT service, crz_segment, round(mean_before) AS trips_per_day_before, round(mean_after) AS trips_per_day_after,
       round(change::DECIMAL(30, 9), 1)::DOUBLE AS pct_change, days_before, days_after
FROM demand_changes
WHERE days_before + days_after > 0
ORDER BY 1, 2
