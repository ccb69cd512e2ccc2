-- The weather bar chart.
SELECT period || ' ' || service AS month_service, weather_class, days, trips_per_day
FROM demand_by_weather
WHERE weather_class IN ('dry', 'wet', 'snow')
