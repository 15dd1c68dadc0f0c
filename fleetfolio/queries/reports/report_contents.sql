-- uses: archived_texts
SELECT * EXCLUDE (elements, ingested_at) FROM archived_texts
