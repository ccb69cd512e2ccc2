-- Each week's share of trips that touch the toll zone, against that of 2024.
SELECT service, date_trunc('week', pickup_date)::DATE AS week_start, count(*) AS trips,
       count(*) FILTER (crz_segment = 'touches_zone') AS touching_trips,
       100 * touching_trips / trips AS pct_touching, pct_touching - min(baseline) AS points_from_baseline
FROM trip_segments
LEFT JOIN (
    SELECT service, 100 * count(*) FILTER (crz_segment = 'touches_zone') / count(*) AS baseline
    FROM trip_segments
    WHERE year(pickup_date) = 2024
    GROUP BY 1
) USING (service)
GROUP BY 1, 2
ORDER BY 1, 2
