-- Each day's weather before and after the fallback fetch.
WITH readings AS (
    SELECT obs_date, datatype, fetched_at, value FROM weather_observations WHERE station_id = 'USW00094728'
    UNION ALL
    SELECT *
    FROM (
        SELECT day, upper(unnest(cells)), '2025-04-01T00:00:00+00:00', unnest(numbers) AS value
        FROM parsed_wide_records
        WHERE station = 'USW00094728'
    )
    WHERE value IS NOT NULL
), revised AS (
    SELECT obs_date AS service_date,
           first(value ORDER BY fetched_at DESC, value DESC) FILTER (datatype = 'PRCP') AS prcp_after,
           first(value ORDER BY fetched_at DESC, value DESC) FILTER (datatype = 'SNOW') AS snow_after
    FROM readings
    GROUP BY 1
)
SELECT service_date, service, trips, prcp_mm AS prcp_before, snow_mm AS snow_before, weather_class AS class_before,
       prcp_after, snow_after,
       if(snow_after > 0, 'snow', if(prcp_after IS NULL, 'no_data', if(prcp_after < 5, 'dry', 'wet'))) AS class_after,
       class_before <> class_after AS class_changed
FROM gold_weather_demand LEFT JOIN revised USING (service_date)
