-- Trips per pickup zone and day.
SELECT pu_zone_id, pickup_date, count(*) AS trips FROM silver_trips GROUP BY 1, 2
