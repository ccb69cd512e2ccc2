-- The join strategy doesn't change the result.
SELECT * FROM trips_with_zone
