-- uses: decode_certificates
-- DuckDB measures edit distance in bytes, so "form" has one byte for each letter or digit.
WITH names AS (
    SELECT
        manufacturer,
        count(*) AS mentions,
        count(*) FILTER (source = 'inventory') AS inventory_rows,
        count(*) FILTER (source = 'certificates') AS certificate_rows,
        regexp_extract_all(lower(manufacturer), '[\pL\p{Nd}]') AS letters
    FROM (
        SELECT manufacturer, 'inventory' AS source FROM equipment_inventory
        UNION ALL SELECT manufacturer, 'contracts' FROM manufacturer_contracts
        UNION ALL SELECT manufacturer, 'certificates' FROM decode_certificates
    )
    WHERE manufacturer IS NOT NULL
    GROUP BY manufacturer
),
spelt AS (SELECT *, (SELECT list_distinct(flatten(list(letters))) FROM names) AS alphabet FROM names)
SELECT
    * EXCLUDE (letters, alphabet),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters], '') AS form
FROM spelt
