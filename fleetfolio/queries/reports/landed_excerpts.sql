-- uses: landed_texts
-- As much of each text as fits into a prompt.
SELECT file_path, left(document_text, 8000) AS document_text FROM landed_texts
