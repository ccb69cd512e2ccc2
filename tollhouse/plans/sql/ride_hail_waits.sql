-- The study period's ride-hail trips, with the wait that counts toward percentiles.
SELECT *, if(wait_min < 0, NULL, wait_min) AS valid_wait FROM trip_segments WHERE service = 'hvfhv'
