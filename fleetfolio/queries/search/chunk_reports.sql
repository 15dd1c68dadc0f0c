-- uses: archived_texts
WITH placed AS (SELECT file_path, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM archived_texts),
spans AS (
    SELECT
        file_path, e.page,
        sum(length(e.content) + 2) OVER (PARTITION BY file_path ORDER BY place) - 2 AS stop,
        length(e.content) AS width
    FROM placed
    WHERE e.content IS NOT NULL
),
cuts AS (
    SELECT
        file_path, document_text,
        [e.content FOR e IN elements IF e.type = 'title' AND e.content != ''][1] AS title,
        unnest(range(0, greatest(length(document_text) - 100, 1), 900)) AS start
    FROM archived_texts
    WHERE document_text != ''
)
SELECT
    file_path,
    (start // 900)::INTEGER AS chunk_position,
    sha256(file_path || '#' || chunk_position) AS chunk_id,
    substring(document_text, start + 1, 1000) AS chunk_to_retrieve,
    concat_ws(E'\n', title, chunk_to_retrieve) AS chunk_to_embed,
    (SELECT list_sort(list_distinct(ifnull(list(page), []))) FROM spans s
        WHERE s.file_path = c.file_path AND width > 0 AND stop > start AND stop - width < start + 1000) AS chunk_pages
FROM cuts c
