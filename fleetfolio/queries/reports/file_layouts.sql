-- uses: landed_files
-- Each file's section tags and blocks, in order.
WITH decoded AS (SELECT *, try(decode(file_content)) AS html FROM landed_files)
SELECT
    source, file_path, file_modified_at, file_size_bytes,
    NOT ifnull(regexp_matches(html, '</html>\s*$'), false) AS failed,
    if(failed, [], regexp_extract_all(
        regexp_replace(html, '(?is)(<table\b.*?</table>)|<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '\1', 'g'),
        '(?is)<section\b[^>]*>|<h1\b.*?</h1>|<h2\b.*?</h2>|<p\b.*?</p>|<table\b.*?</table>|<figure\b.*?</figure>'
    )) AS blocks
FROM decoded
