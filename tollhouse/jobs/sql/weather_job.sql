-- The documents of the fallback fetch.
SELECT 'GHCND:' || station AS station, span[1] AS start_date, span[2] AS end_date,
       '2025-04-01T00:00:00+00:00' AS fetched_at,
       ifnull(sum(list_count(numbers)) FILTER (inside), 0)::BIGINT AS n_results,
       min(list_min(numbers)) FILTER (inside) AS min_value, max(list_max(numbers)) FILTER (inside) AS max_value
FROM (
    SELECT *, day BETWEEN span[1]::DATE AND span[2]::DATE AS inside
    FROM (
        SELECT *, unnest([['2024-11-01', '2024-12-31'], ['2025-01-01', '2025-02-28']]) AS span
        FROM parsed_wide_records
        WHERE station IS NOT NULL
    )
)
GROUP BY 1, 2, 3
