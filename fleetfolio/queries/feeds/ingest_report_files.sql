SELECT file_path, file_size_bytes, file_modified_at, sha256(file_content) AS content_sha256
FROM report_files
WHERE suffix(file_path, '.pdf')
