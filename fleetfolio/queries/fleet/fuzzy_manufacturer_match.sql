-- uses: manufacturer_spellings
WITH certified AS (FROM manufacturer_spellings WHERE certificate_rows > 0 AND form != '')
SELECT
    i.manufacturer, i.inventory_rows,
    c.manufacturer AS matched_manufacturer,
    levenshtein(i.form, c.form)::INTEGER AS distance
FROM manufacturer_spellings i
LEFT JOIN certified c ON i.form != '' AND levenshtein(i.form, c.form) <= 2
WHERE i.inventory_rows > 0 AND i.certificate_rows = 0
QUALIFY row_number() OVER (PARTITION BY i.manufacturer ORDER BY distance, c.certificate_rows DESC, c.manufacturer) = 1
