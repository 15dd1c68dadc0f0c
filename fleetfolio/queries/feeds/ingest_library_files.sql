SELECT file_path, file_modified_at, file_size_bytes, sha256(file_content) AS content_sha256
FROM library_files
WHERE suffix(file_path, '.pdf')
