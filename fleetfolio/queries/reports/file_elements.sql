-- uses: file_layouts
WITH blocks AS (
    SELECT source, file_path, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS place FROM file_layouts
),
read AS (
    SELECT
        *,
        lower(regexp_extract(block, '\w+')) AS tag,
        count(*) FILTER (block ILIKE '<section%') OVER (PARTITION BY source, file_path ORDER BY place) AS page,
        trim(regexp_replace(array_to_string([
            CASE
                WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
                WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&deg;': '°'}[piece], piece)
            END
            FOR piece IN regexp_extract_all(regexp_replace(block, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&')
        ], ''), '\s+', ' ', 'g'), ' ') AS text
    FROM blocks
)
SELECT
    source, file_path,
    (row_number() OVER (PARTITION BY source, file_path ORDER BY place) - 1)::INTEGER AS element_index,
    CASE tag WHEN 'h1' THEN 'title' WHEN 'h2' THEN 'section_header' WHEN 'p' THEN 'text' ELSE tag END AS element_type,
    page::INTEGER AS page,
    CASE tag WHEN 'table' THEN block WHEN 'figure' THEN NULL ELSE text END AS content,
    CASE tag WHEN 'figure' THEN nullif(text, '') END AS description
FROM read
WHERE tag != 'section'
