-- Trips per day, service and zone segment.
SELECT pickup_date AS day, service, crz_segment, count(*) AS trips FROM trip_segments GROUP BY 1, 2, 3
