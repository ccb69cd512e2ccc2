-- Each segment's change in trips per day between 2024 and the toll, unrounded.
SELECT service, crz_segment,
       mean(trips) FILTER (year(day) = 2024) AS mean_before, mean(trips) FILTER (day >= '2025-01-05') AS mean_after,
       count(*) FILTER (year(day) = 2024) AS days_before, count(*) FILTER (day >= '2025-01-05') AS days_after,
       100 * mean_after / mean_before - 100 AS change,
       100 * mean(trips) FILTER (day >= '2025-01-06') / mean(trips) FILTER (day <= '2024-12-19') - 100
           AS change_without_holidays
FROM segment_days
GROUP BY 1, 2
