WITH decoded AS (
    SELECT *, try_cast(prepared_doc AS JSON) -> '$.document' AS document FROM prepared_documents
),
entries AS (
    SELECT
        * EXCLUDE (prepared_doc, document),
        document ->> 'source_uri' AS source_uri,
        unnest(document -> '$.contents[*]') AS entry,
        generate_subscripts(json_extract(document, '$.contents[*]'), 1) AS entry_number
    FROM decoded
)
SELECT
    entry ->> 'chunk_id' AS chunk_id,
    (entry ->> 'chunk_position')::INTEGER AS chunk_position,
    entry ->> 'chunk_to_retrieve' AS chunk_to_retrieve,
    entry ->> 'chunk_to_embed' AS chunk_to_embed,
    from_json(entry -> 'pages', '["INTEGER"]') AS chunk_pages,
    * EXCLUDE (entry),
    chunk_id IS NOT NULL AND ifnull(chunk_to_embed, '') != '' AS searchable
FROM entries
