-- uses: file_contents
SELECT * FROM file_contents WHERE source = 'library_files' AND suffix(file_path, '.pdf')
