-- The raw table holds the delivered rows unchanged.
SELECT * FROM hvfhv_trips
