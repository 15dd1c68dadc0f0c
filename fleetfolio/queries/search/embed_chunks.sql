-- uses: search_chunks text_vectors
SELECT chunk_id, chunk_to_embed, embedding
FROM (SELECT DISTINCT chunk_id, chunk_to_embed FROM search_chunks) JOIN text_vectors ON text = chunk_to_embed
