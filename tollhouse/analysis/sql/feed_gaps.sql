-- Each named platform's trips on every day of the study, against the median of the weekday's deliveries.
SELECT platform, service_date, count(service) AS trips,
       ifnull(median(nullif(count(service), 0)) OVER (PARTITION BY platform, dayofweek(service_date)), 0)
           AS usual_trips,
       usual_trips >= 10 AND 2 * trips < usual_trips AS is_gap
FROM (
    SELECT platform, DATE '2024-11-01' + unnest(range(120))::INTEGER AS service_date
    FROM (SELECT DISTINCT platform FROM trip_segments WHERE platform IS NOT NULL)
)
LEFT JOIN (SELECT platform, pickup_date AS service_date, service FROM trip_segments) USING (platform, service_date)
GROUP BY 1, 2
