-- The toll zone's size and reach under other minimums of pickups.
WITH listed AS (
    SELECT min_pickups, count(zone_id) AS zones, count(*) FILTER (borough <> 'Manhattan') AS bad_zones,
           list(zone_id) AS ids
    FROM (VALUES (1), (50), (200), (1000)) AS thresholds (min_pickups)
    LEFT JOIN gold_crz_zones ON fee_share >= 0.9 AND pickups_2025 >= min_pickups
    GROUP BY 1
)
SELECT min_pickups, zones, bad_zones,
       (SELECT count(*) FROM trip_segments WHERE pu_zone_id IN ids OR do_zone_id IN ids) AS touching_trips
FROM listed
