-- uses: chunk_states question_scores
SELECT
    question_id,
    (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INTEGER AS rank,
    chunk_id, score, file_path
FROM chunk_states JOIN question_scores ON text_id = md5(chunk_to_embed)
WHERE state = 'new' AND starts_with(file_path, ifnull(folder, ''))
QUALIFY rank <= 5
