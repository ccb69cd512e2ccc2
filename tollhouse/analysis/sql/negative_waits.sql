-- Ride-hail trips with a negative wait.
SELECT sum(if(wait_min < 0, 1, 0))::BIGINT AS negative_waits_excluded, sum(1)::BIGINT AS trips,
       round(1e5 * negative_waits_excluded / trips) / 1e3 AS pct
FROM ride_hail_waits
