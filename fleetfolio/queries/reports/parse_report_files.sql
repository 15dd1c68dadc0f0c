-- uses: file_layouts file_elements
SELECT * EXCLUDE (source)
FROM (
    SELECT *, false AS failed FROM file_elements
    UNION ALL BY NAME
    SELECT source, file_path, -1 AS element_index, failed FROM file_layouts WHERE failed
)
WHERE source = 'report_files' AND suffix(file_path, '.pdf')
