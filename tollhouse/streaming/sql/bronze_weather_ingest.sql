-- The header of each weather document.
SELECT source_file, doc IS NOT NULL AS readable, doc ->> 'station' AS station, doc ->> 'start' AS start_date,
       doc ->> 'end' AS end_date, doc ->> 'fetched_at' AS fetched_at,
       if(json_type(doc, 'results') = 'ARRAY', json_array_length(doc, 'results'), NULL)::BIGINT AS n_results
FROM readable_documents
