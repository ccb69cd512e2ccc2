-- Repeated, revised and withdrawn readings per element.
SELECT datatype, count(*) AS readings, count(*) FILTER (len(history) > 1) AS repeated,
       count(*) FILTER (list_max(history) > list_min(history)) AS revised,
       count(*) FILTER (history[-1] IS NULL AND list_count(history) > 0) AS withdrawn,
       max(list_max(history) - list_min(history)) AS largest_revision
FROM (
    SELECT datatype, list(value ORDER BY fetched_at NULLS FIRST) AS history
    FROM (
        SELECT obs_date, station_id, datatype, fetched_at, max(value) AS value
        FROM weather_observations
        WHERE obs_date IS NOT NULL AND station_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY obs_date, station_id, datatype
)
GROUP BY 1
