-- uses: file_contents
SELECT * FROM file_contents WHERE source = 'report_files'
