-- Raw ride-hail rows against their complete, distinct keys.
WITH keys AS (
    SELECT platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id, trip_miles, passenger_fare
    FROM conform_trips
    WHERE service = 'hvfhv'
), complete AS (
    FROM keys WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, total_rows - distinct_keys AS duplicate_rows
FROM (
    SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM complete) AS null_key_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS distinct_keys
    FROM keys
)
