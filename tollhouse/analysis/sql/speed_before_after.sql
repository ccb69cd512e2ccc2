-- Total distance over total time in each window.
SELECT crz_segment, pickup_hour, max(mph) FILTER (NOT is_after) AS mph_before, max(mph) FILTER (is_after) AS mph_after,
       100 * (mph_after / mph_before - 1) AS pct_change
FROM (
    SELECT crz_segment, pickup_hour,
           CASE WHEN pickup_date < '2025-01-01' THEN false WHEN pickup_date > '2025-01-04' THEN true END AS is_after,
           fsum(trip_miles) / (sum(trip_time_s) / 3600) AS mph
    FROM trip_segments
    WHERE trip_miles > 0
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
