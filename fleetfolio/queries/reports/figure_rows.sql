-- uses: report_contents decode_certificates
SELECT
    file_path,
    (generate_subscripts(figure_descriptions, 1) - 1)::INTEGER AS figure_index,
    r.file_name,
    unnest(figure_descriptions) AS figure_description,
    equipment_name, model_number, manufacturer
FROM report_contents r LEFT JOIN decode_certificates USING (file_path)
