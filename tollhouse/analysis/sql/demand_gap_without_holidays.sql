-- The demand gap without the holiday fortnight, rounded last.
SELECT service, round(COLUMNS('.*pct.*')::DECIMAL(30, 9), 1)::DOUBLE AS '\0'
FROM (
    SELECT service, sum(change_without_holidays) FILTER (crz_segment = 'touches_zone') AS touches_zone_pct,
           sum(change_without_holidays) FILTER (crz_segment = 'outside') AS outside_pct,
           touches_zone_pct - outside_pct AS gap_pct_points
    FROM demand_changes
    GROUP BY 1
)
ORDER BY 1
