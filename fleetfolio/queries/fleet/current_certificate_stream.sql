-- uses: decode_certificates
SELECT
    manufacturer, equipment_type, certification_id, certification_status, model_number, file_path,
    count(*) OVER line AS reports,
    count(*) FILTER (certification_status = 'CONDITIONAL') OVER line AS conditional_reports
FROM decode_certificates
WHERE manufacturer IS NOT NULL AND equipment_type IS NOT NULL
WINDOW line AS (PARTITION BY manufacturer, equipment_type)
QUALIFY row_number() OVER (line ORDER BY certification_id DESC, file_path DESC) = 1
