-- The latest readings per station and day.
SELECT obs_date, station_id,
       min(value) FILTER (datatype = 'PRCP') AS prcp, min(value) FILTER (datatype = 'SNOW') AS snow,
       min(value) FILTER (datatype = 'TMAX') AS tmax, min(value) FILTER (datatype = 'TMIN') AS tmin
FROM stream_latest_weather
GROUP BY 1, 2
