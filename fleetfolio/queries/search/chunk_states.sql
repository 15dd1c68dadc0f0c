-- uses: prepared_entries
-- The current chunks of all deliveries ("new") and of those before October 2025 ("old").
WITH versions AS (
    SELECT 'new' AS state, file_path, max(file_modified_at) AS file_modified_at FROM prepared_documents GROUP BY file_path
    UNION ALL
    SELECT 'old', file_path, max(file_modified_at) FROM prepared_documents
    WHERE file_modified_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' GROUP BY file_path
)
SELECT *
FROM prepared_entries JOIN versions USING (file_path, file_modified_at)
WHERE searchable
QUALIFY row_number() OVER (
    PARTITION BY state, chunk_id ORDER BY file_modified_at DESC, file_path DESC, entry_number DESC
) = 1
