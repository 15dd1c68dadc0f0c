-- uses: report_contents decode_certificates
SELECT
    file_path,
    (generate_subscripts(table_contents, 1) - 1)::INTEGER AS table_index,
    r.file_name,
    unnest(table_contents) AS table_html,
    equipment_name, model_number, manufacturer
FROM report_contents r LEFT JOIN decode_certificates USING (file_path)
