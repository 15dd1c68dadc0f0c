-- uses: file_layouts file_elements
WITH gathered AS (
    SELECT
        source, file_path,
        list({'type': element_type, 'page': page, 'content': content} ORDER BY element_index) AS found
    FROM file_elements
    GROUP BY ALL
)
SELECT
    source, file_path, file_modified_at, file_size_bytes,
    string_split(file_path, '/')[-1] AS file_name,
    ifnull(found, []) AS elements,
    ifnull(list_aggregate([e.content FOR e IN found], 'string_agg', E'\n\n'), '') AS document_text,
    len([b FOR b IN blocks IF b ILIKE '<section%'])::INTEGER AS num_pages,
    len([e FOR e IN elements IF e.type = 'table'])::INTEGER AS num_tables,
    len([e FOR e IN elements IF e.type = 'figure'])::INTEGER AS num_figures
FROM file_layouts LEFT JOIN gathered USING (source, file_path)
WHERE NOT failed
