-- The latest value of each reading.
SELECT obs_date, station_id, datatype, max(fetched_at) AS fetched_at,
       first(value ORDER BY fetched_at DESC NULLS LAST, value DESC NULLS LAST) AS value, count(*) AS versions
FROM weather_observations
GROUP BY 1, 2, 3
