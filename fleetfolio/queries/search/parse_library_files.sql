-- uses: library_texts
SELECT
    f.file_path, f.file_size_bytes,
    elements IS NULL AS failed,
    num_pages,
    len(elements)::INTEGER AS num_elements,
    [e.content FOR e IN elements IF e.type = 'title' AND e.content != ''][1] AS title,
    document_text
FROM library_files f LEFT JOIN library_texts USING (file_path)
WHERE suffix(f.file_path, '.pdf')
