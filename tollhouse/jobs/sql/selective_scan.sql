-- One zone's trips of one week, the same from either layout.
SELECT unnest(['partitioned', 'clustered']) AS layout, count(*) AS trips, mean(trip_miles) AS avg_miles
FROM month_of_trips
WHERE day(pickup_date) BETWEEN 13 AND 19 AND pu_zone_id = 132
