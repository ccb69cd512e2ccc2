-- Trips per day by month, service and weather class.
SELECT period, service, weather_class, count(service_date) AS days, round(sum(trips) / days) AS trips_per_day
FROM gold_weather_demand
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
