-- uses: chunk_reports text_vectors
-- reading library_texts as archived_texts
-- reading chunk_reports as search_chunks
SELECT file_path AS source_uri, chunk_position, chunk_id, embedding
FROM chunk_reports JOIN text_vectors ON text = chunk_to_embed
