-- uses: table_specifications
WITH listed AS (
    SELECT *, regexp_extract_all(
        regexp_replace(table_html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'),
        '(?is)<tr\b.*?</tr>') AS lines
    FROM table_specifications
),
lines AS (
    SELECT
        file_path, table_index,
        (generate_subscripts(lines, 1) - 2)::INTEGER AS row_index,
        regexp_extract_all(unnest(lines), '(?is)<t[dh]\b.*?</t[dh]>') AS cells
    FROM listed
),
cells AS (
    SELECT * EXCLUDE (cells), (generate_subscripts(cells, 1) - 1)::INTEGER AS column_index, unnest(cells) AS cell FROM lines
),
cleaned AS (
    SELECT
        * EXCLUDE (cell),
        trim(regexp_replace(array_to_string([
            CASE
                WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
                WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&deg;': '°'}[piece], piece)
            END
            FOR piece IN regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&')
        ], ''), '\s+', ' ', 'g'), ' ') AS value
    FROM cells
)
SELECT body.*, top.value AS header
FROM cleaned body
LEFT JOIN (FROM cleaned WHERE row_index = -1) top USING (file_path, table_index, column_index)
WHERE body.row_index >= 0
