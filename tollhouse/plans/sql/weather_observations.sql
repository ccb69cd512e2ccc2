-- One row per element of each document's results.
SELECT source_file, fetched_at,
       try_cast(regexp_extract(item ->> 'date', '^\d{4}-\d{2}-\d{2}') AS DATE) AS obs_date,
       regexp_replace(item ->> 'station', '^GHCND:', '') AS station_id,
       item ->> 'datatype' AS datatype,
       if(json_type(item, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), item ->> 'value', NULL)::DOUBLE AS value
FROM (
    SELECT source_file, fetched_at, unnest(items) AS item
    FROM (
        SELECT source_file, doc ->> 'fetched_at' AS fetched_at, doc -> '$.results[*]' AS items FROM readable_documents
    )
)
