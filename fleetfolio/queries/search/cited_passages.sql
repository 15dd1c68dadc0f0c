-- uses: chunk_reports certificate_catalog_refresh question_scores
-- reading landed_texts as archived_texts
-- reading chunk_reports as search_chunks
SELECT
    question_id,
    (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, file_path, chunk_position))::INTEGER AS rank,
    score, file_path, chunk_position, chunk_to_retrieve AS passage, certification_id, model_number
FROM chunk_reports
JOIN certificate_catalog_refresh USING (file_path)
JOIN question_scores ON text_id = md5(chunk_to_embed)
WHERE score >= 0.2
QUALIFY rank <= 3
