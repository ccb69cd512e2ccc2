-- Each other weather class against the month's dry days.
SELECT period, service, weather_class, count(service_date) AS days,
       round((100 * mean(trips) / min(dry_mean) - 100)::DECIMAL(30, 9), 1)::DOUBLE AS pct_vs_dry_days_same_month
FROM (
    SELECT *, mean(trips) FILTER (weather_class = 'dry') OVER (PARTITION BY period, service) AS dry_mean
    FROM gold_weather_demand
)
WHERE dry_mean IS NOT NULL AND weather_class <> 'dry'
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
