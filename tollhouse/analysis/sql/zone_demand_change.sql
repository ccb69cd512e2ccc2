-- Pickups per calendar day of each window, for each listed zone that has any.
SELECT locationid AS zone_id, zone_name AS zone, borough,
       locationid IN (SELECT zone_id FROM gold_crz_zones WHERE in_crz) AS in_crz,
       count(*) FILTER (pickup_date < '2025-01-01') / 61 AS pickups_per_day_before,
       count(*) FILTER (pickup_date > '2025-01-04') / 55 AS pickups_per_day_after,
       100 * (pickups_per_day_after / nullif(pickups_per_day_before, 0) - 1) AS pct_change
FROM trip_segments JOIN zone_lookup ON locationid = pu_zone_id
WHERE pickup_date NOT BETWEEN '2025-01-01' AND '2025-01-04'
GROUP BY 1, 2, 3
