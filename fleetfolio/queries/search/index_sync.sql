-- uses: chunk_states text_vectors
SELECT
    chunk_id,
    CASE
        WHEN o.state IS NULL THEN 'added'
        WHEN n.state IS NULL THEN 'removed'
        WHEN o.chunk_to_embed != n.chunk_to_embed THEN 'reembedded'
        ELSE 'kept'
    END AS action,
    n.file_modified_at, n.chunk_to_retrieve, embedding
FROM (FROM chunk_states WHERE state = 'old') o
FULL JOIN (FROM chunk_states WHERE state = 'new') n USING (chunk_id)
LEFT JOIN text_vectors ON text = n.chunk_to_embed
