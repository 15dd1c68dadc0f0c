-- uses: archived_texts decode_certificates
SELECT
    r.file_path, r.file_name, document_text, num_pages, num_tables, num_figures,
    c.* EXCLUDE (file_path, file_name, malformed),
    ingested_at
FROM archived_texts r LEFT JOIN decode_certificates c ON r.file_path = c.file_path
