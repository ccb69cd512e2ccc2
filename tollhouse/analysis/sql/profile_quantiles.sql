-- The values at fixed ranks of raw duration and distance.
SELECT metric, p::DECIMAL(5, 4) AS quantile_p, n_values, sorted[ceil(p * n_values)::BIGINT] AS quantile_value
FROM (
    SELECT 'trip_time' AS metric, unnest([0.001, 0.01, 0.5, 0.99, 0.9999]) AS p, count(trip_time) AS n_values,
           list_sort(list(trip_time::DOUBLE)) AS sorted
    FROM hvfhv_trips
    UNION ALL
    SELECT 'trip_miles', unnest([0.001, 0.5, 0.99, 0.9999]), count(trip_miles), list_sort(list(trip_miles))
    FROM hvfhv_trips
)
