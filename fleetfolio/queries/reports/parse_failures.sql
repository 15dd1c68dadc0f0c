WITH checked AS (
    SELECT *, if(json_valid(parsed_doc), if(json_type(parsed_doc) = 'OBJECT', parsed_doc, NULL), NULL) AS doc
    FROM parsed_reports
)
SELECT
    file_path,
    if(doc IS NULL, 'invalid_json', 'error_status') AS reason,
    CASE json_type(doc, '$.error_status')
        WHEN 'VARCHAR' THEN doc ->> '$.error_status'
        WHEN 'ARRAY' THEN doc ->> '$.error_status[0].error_message'
    END AS message,
    ingested_at
FROM checked
WHERE doc IS NULL OR json_type(doc, '$.error_status') != 'NULL'
