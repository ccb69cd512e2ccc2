-- Every day of each station's range, grouped by year.
SELECT station, min(day) AS window_start, max(day) AS window_end, count(*) AS window_days,
       count(*) FILTER (day IN reported) AS days_reported
FROM (
    SELECT station, reported,
           unnest(generate_series(list_min(reported), list_max(reported), INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT station, list(DISTINCT day) AS reported
        FROM parsed_wide_records
        WHERE station IS NOT NULL AND day IS NOT NULL
        GROUP BY 1
    )
)
GROUP BY station, year(day)
