-- Each weather document as JSON, or null if it is no complete object.
SELECT source_file, try(if(json_type(doc_text) = 'OBJECT', doc_text, NULL)) AS doc FROM weather_docs
