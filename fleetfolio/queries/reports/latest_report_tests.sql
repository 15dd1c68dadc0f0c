-- uses: certificate_catalog report_dates test_result_summary
SELECT equipment_type, file_path, report_date, certification_id, model_number, t.* EXCLUDE (file_path)
FROM certificate_catalog
JOIN report_dates USING (file_path)
LEFT JOIN test_result_summary t USING (file_path)
WHERE equipment_type IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY equipment_type ORDER BY report_date DESC, file_path DESC) = 1
