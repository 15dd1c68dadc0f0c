-- uses: table_rows certificate_catalog
SELECT
    file_path, table_index, row_index, certification_id, model_number,
    cell['Feature'] AS feature,
    cell['Tolerance Type'] AS tolerance_type,
    cell['Symbol'] AS symbol,
    cell['Value'] AS tolerance_text,
    try_cast(regexp_extract(cell['Value'], '^±(\d+(\.\d+)?) mm$', 1) AS DOUBLE) AS tolerance_mm,
    cell['Datum Ref'] AS datum_ref,
    cell['Status'] AS status
FROM table_rows JOIN certificate_catalog USING (file_path)
WHERE cell['Feature'] ILIKE '%mounting surface%'
