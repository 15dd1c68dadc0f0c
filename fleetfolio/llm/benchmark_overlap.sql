WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0),
windows AS MATERIALIZED (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)),
hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows b USING (phrase) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL),
sizes AS (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
