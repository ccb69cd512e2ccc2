-- January's trips and miles per day and pickup zone, which any layout must preserve.
SELECT pickup_date, pu_zone_id, count(*) AS trips, fsum(trip_miles) AS total_miles FROM month_of_trips GROUP BY 1, 2
