-- uses: parse_failures
WITH sound AS (
    SELECT *, try_cast(parsed_doc AS JSON) AS doc FROM parsed_reports ANTI JOIN parse_failures USING (file_path)
),
trees AS (
    SELECT *, from_json(
        doc -> '$.document.elements', '[{"type": "VARCHAR", "page": "INTEGER", "content": "VARCHAR", "description": "VARCHAR"}]'
    ) AS elements
    FROM sound
)
SELECT
    file_path,
    doc ->> '$.metadata.file_metadata.file_name' AS file_name,
    doc ->> '$.metadata.version' AS parse_version,
    ifnull(list_aggregate([e.content FOR e IN elements], 'string_agg', E'\n\n'), '') AS document_text,
    len(from_json(doc -> '$.document.pages', '["JSON"]'))::INTEGER AS num_pages,
    [e.content FOR e IN elements IF e.type = 'table'] AS table_contents,
    [e.description FOR e IN elements IF e.type = 'figure'] AS figure_descriptions,
    len(table_contents)::INTEGER AS num_tables,
    len(figure_descriptions)::INTEGER AS num_figures,
    len([e FOR e IN elements IF e.type = 'text'])::INTEGER AS num_text_blocks,
    elements,
    ingested_at
FROM trees
