-- uses: printed_labels
SELECT
    file_path, file_name, num_pages, num_tables, num_figures,
    printed['equipment type'] AS equipment_name,
    printed['model number'] AS model_number,
    printed['manufacturer'] AS manufacturer,
    printed['equipment type'] AS equipment_type,
    printed['certification id'] AS certification_id,
    printed['certification status'] AS certification_status,
    printed['safety standard'] AS safety_rating,
    printed['material (primary)'] AS material_type,
    try_cast(regexp_extract(printed['weight'], '^(-?\d+(\.\d+)?) kg$', 1) AS DOUBLE) AS weight_kg,
    printed['voltage rating'] AS voltage_rating,
    printed['ip rating'] AS ip_rating,
    try_cast(temperature.low AS DOUBLE) AS operating_temp_min_c,
    try_cast(temperature.high AS DOUBLE) AS operating_temp_max_c,
    printed['compliance standards'] AS compliance_standards
FROM (
    SELECT *, regexp_extract(
        printed['operating temp range'], '^(-?\d+(?:\.\d+)?)°C to (-?\d+(?:\.\d+)?)°C$', ['low', 'high']
    ) AS temperature
    FROM printed_labels
)
