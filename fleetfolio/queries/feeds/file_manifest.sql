-- uses: landed_files
SELECT source, file_path, string_split(file_path, '/')[-1] AS file_name, file_size_bytes, file_modified_at
FROM landed_files
