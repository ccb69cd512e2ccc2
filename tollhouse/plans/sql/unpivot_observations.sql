-- One observation per cell that holds a number.
SELECT *
FROM (
    SELECT date_text || 'T00:00:00' AS obs_time, upper(unnest(cells)) AS datatype, 'GHCND:' || station AS station,
           '' AS attributes, unnest(numbers) AS value
    FROM parsed_wide_records
)
WHERE value IS NOT NULL
