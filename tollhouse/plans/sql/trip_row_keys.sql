-- Deliveries per hashed business key. Very small and very large amounts are written like 1.0E-4.
WITH spelled AS (
    SELECT *, [
        CASE WHEN amount = 0 OR abs(amount) >= 1e-3 AND abs(amount) < 1e7 THEN amount::VARCHAR
             ELSE regexp_replace(printf('%.14E', amount), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END
        FOR amount IN [trip_miles, passenger_fare]
    ] AS amounts
    FROM conform_trips
)
SELECT sha256(concat_ws('|', service, platform_code, pickup_ts, dropoff_ts, pu_zone_id, do_zone_id,
                        amounts[1], amounts[2])) AS row_key,
       count(*) AS copies, count(DISTINCT source_file) AS n_files, min(source_file) AS first_file
FROM spelled
GROUP BY 1
