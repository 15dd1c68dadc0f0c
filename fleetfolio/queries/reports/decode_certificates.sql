WITH checked AS (
    SELECT *, if(json_valid(reply), if(json_type(reply) = 'OBJECT', reply, NULL), NULL) AS doc FROM extraction_replies
)
-- The JSON text of a quoted number keeps its quotes, so only true numbers can be cast.
SELECT
    file_path, file_name,
    doc IS NULL AS malformed,
    doc ->> 'equipment_name' AS equipment_name,
    doc ->> 'model_number' AS model_number,
    doc ->> 'manufacturer' AS manufacturer,
    doc ->> 'equipment_type' AS equipment_type,
    doc ->> 'certification_id' AS certification_id,
    doc ->> 'certification_status' AS certification_status,
    doc ->> 'safety_rating' AS safety_rating,
    doc ->> 'material_type' AS material_type,
    try_cast((doc -> 'weight_kg')::VARCHAR AS DOUBLE) AS weight_kg,
    doc ->> 'voltage_rating' AS voltage_rating,
    doc ->> 'ip_rating' AS ip_rating,
    try_cast((doc -> 'operating_temp_min_c')::VARCHAR AS DOUBLE) AS operating_temp_min_c,
    try_cast((doc -> 'operating_temp_max_c')::VARCHAR AS DOUBLE) AS operating_temp_max_c,
    doc ->> 'compliance_standards' AS compliance_standards
FROM checked
