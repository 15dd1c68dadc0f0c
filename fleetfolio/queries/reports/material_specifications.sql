-- uses: table_rows certificate_catalog
SELECT
    file_path, table_index, row_index, certification_id, model_number,
    cell['Component'] AS component,
    cell['Material'] AS material,
    cell['Grade/Spec'] AS grade,
    try_cast(regexp_extract(cell['Thickness (mm)'], '^\d+(\.\d+)?$') AS DOUBLE) AS thickness_mm,
    cell['Hardness'] AS hardness
FROM table_rows JOIN certificate_catalog USING (file_path)
WHERE component IS NOT NULL AND material IS NOT NULL
