-- Both segments' changes and their difference, unrounded.
SELECT service, sum(change) FILTER (crz_segment = 'touches_zone') AS touches_zone_pct,
       sum(change) FILTER (crz_segment = 'outside') AS outside_pct, touches_zone_pct - outside_pct AS gap_pct_points
FROM demand_changes
GROUP BY 1
