SELECT 'report_files' AS source, * FROM report_files
UNION ALL SELECT 'library_files', * FROM library_files
