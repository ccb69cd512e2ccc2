-- The driver share chart per reader.
SELECT reader, platform_segment, era, if(abs(fares) > 1e-9, round(pay / fares, 3), NULL) AS driver_share
FROM (
    SELECT reader, platform || ' - ' || crz_segment AS platform_segment, if(fee_era = 'toll', 'after', 'before') AS era,
           fsum(driver_pay) FILTER (sees_pay) AS pay, fsum(passenger_fare) AS fares
    FROM reader_rights JOIN trip_segments ON sees_all OR platform_code IN scopes
    WHERE service = 'hvfhv'
    GROUP BY 1, 2, 3
)
