-- uses: chunk_states text_vectors
SELECT chunk_id, file_path, chunk_position, chunk_to_embed, embedding
FROM chunk_states JOIN text_vectors ON text = chunk_to_embed
WHERE state = 'new'
