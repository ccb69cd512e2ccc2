-- January's trips and miles per platform.
SELECT platform_code, count(*) AS trips, mean(trip_miles) AS avg_miles, fsum(trip_miles) AS total_miles,
       (SELECT fsum(trip_miles) FROM month_of_trips) AS month_miles
FROM month_of_trips
GROUP BY 1
