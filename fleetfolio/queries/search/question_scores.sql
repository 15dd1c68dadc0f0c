-- uses: text_vectors
-- The cosine of every question with every text, by brute force.
WITH directed AS (SELECT text, md5(text) AS text_id, embedding FROM text_vectors WHERE norm > 0)
SELECT question_id, folder, t.text_id, round(list_inner_product(q.embedding, t.embedding), 9) AS score
FROM search_questions JOIN directed q ON q.text = question, directed t
