-- uses: chunk_reports
-- reading library_texts as archived_texts
SELECT file_path AS source_uri, c.* EXCLUDE (file_path), file_modified_at, file_size_bytes
FROM chunk_reports c JOIN library_files USING (file_path)
