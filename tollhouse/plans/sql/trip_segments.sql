-- The study period's trips with their relation to the toll zone.
WITH tolled AS (SELECT zone_id FROM gold_crz_zones WHERE in_crz)
SELECT *, if(pu_zone_id IN (FROM tolled) OR do_zone_id IN (FROM tolled), 'touches_zone', 'outside') AS crz_segment
FROM silver_trips
WHERE period IN ('2024-11', '2024-12', '2025-01', '2025-02')
