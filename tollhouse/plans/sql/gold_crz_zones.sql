-- Fee incidence per listed pickup zone under the toll.
SELECT *, pickups_2025 >= 200 AND fee_share >= 0.9 AS in_crz
FROM (
    SELECT locationid AS zone_id, zone_name AS zone, borough, count(*) AS pickups_2025,
           (round(1e5 * count(*) FILTER (cbd_congestion_fee > 0) / count(*)) / 1e5)::DECIMAL(6, 5) AS fee_share
    FROM zone_lookup JOIN silver_trips ON pu_zone_id = locationid
    WHERE pickup_date >= DATE '2025-01-06' AND pickup_date < DATE '2025-03-01'
    GROUP BY 1, 2, 3
)
