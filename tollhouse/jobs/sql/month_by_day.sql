-- January's trips and miles per day, which any layout must preserve.
SELECT pickup_date, count(*) AS trips, fsum(trip_miles) AS total_miles FROM month_of_trips GROUP BY 1
