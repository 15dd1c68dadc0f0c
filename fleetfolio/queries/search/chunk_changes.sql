-- uses: chunk_states
WITH compared AS (
    SELECT *, json_array(chunk_position, chunk_to_retrieve, chunk_to_embed, chunk_pages, source_uri) AS content
    FROM chunk_states
)
SELECT
    chunk_id,
    CASE WHEN o.state IS NULL THEN 'insert' WHEN n.state IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.chunk_to_embed AS old_text,
    n.chunk_to_embed AS new_text
FROM (FROM compared WHERE state = 'old') o
FULL JOIN (FROM compared WHERE state = 'new') n USING (chunk_id)
WHERE o.content IS DISTINCT FROM n.content
