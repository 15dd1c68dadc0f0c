-- uses: landed_texts landed_excerpts
-- Each text with a map from lower-case label to the first value printed beside it.
WITH listed AS (
    SELECT file_path, regexp_extract_all(
        regexp_replace(document_text, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'),
        '(?is)<tr\b.*?</tr>') AS lines
    FROM landed_excerpts
),
lines AS (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM listed),
cleaned AS (
    SELECT file_path, place, [
        trim(regexp_replace(array_to_string([
            CASE
                WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
                WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&deg;': '°'}[piece], piece)
            END
            FOR piece IN regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&')
        ], ''), '\s+', ' ', 'g'), ' ')
        FOR cell IN regexp_extract_all(line, '(?is)<t[dh]\b.*?</t[dh]>')
    ] AS cells
    FROM lines
),
firsts AS (
    SELECT file_path, lower(cells[1]) AS label, nullif(arg_min(cells[2], place), '') AS value
    FROM cleaned
    WHERE len(cells) = 2
    GROUP BY ALL
)
SELECT *
FROM landed_texts
LEFT JOIN (SELECT file_path, map_from_entries(list((label, value))) AS printed FROM firsts GROUP BY ALL) USING (file_path)
