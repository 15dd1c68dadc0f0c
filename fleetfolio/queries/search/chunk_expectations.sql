-- uses: prepared_entries
SELECT 'chunk_id_not_null' AS rule, count(chunk_id) AS passed, count(*) - passed AS failed FROM prepared_entries
UNION ALL
SELECT 'chunk_to_embed_not_empty', count(nullif(chunk_to_embed, '')) AS passed, count(*) - passed FROM prepared_entries
UNION ALL
SELECT 'all', count(*) FILTER (searchable), count(*) FILTER (NOT searchable) FROM prepared_entries
