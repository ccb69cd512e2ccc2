-- Distinct valid trips per day and platform.
SELECT pickup_date, service, platform_code, count(*) AS trips, fsum(trip_miles) AS total_miles,
       fsum(passenger_fare) AS total_passenger_fare
FROM silver_trips
GROUP BY 1, 2, 3
