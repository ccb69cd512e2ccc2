-- Ride-hail trips charged under the toll, per platform.
SELECT platform, trips, round(1e3 * charged / trips) / 10 AS pct_trips_with_fee,
       round((fees / nullif(charged, 0))::DECIMAL(30, 12), 2)::DOUBLE AS avg_fee_when_charged
FROM (
    SELECT platform, count(*) AS trips, count(*) FILTER (cbd_congestion_fee > 0) AS charged,
           fsum(cbd_congestion_fee) AS fees
    FROM trip_segments
    WHERE fee_era = 'toll' AND service = 'hvfhv'
    GROUP BY 1
)
