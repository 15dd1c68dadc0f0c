-- uses: prepared_entries text_vectors
SELECT chunk_id, file_path, file_modified_at, chunk_to_embed, embedding
FROM prepared_entries JOIN text_vectors ON text = chunk_to_embed
WHERE searchable
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY file_modified_at DESC, file_path DESC, entry_number DESC) = 1
