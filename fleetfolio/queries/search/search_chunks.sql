-- uses: prepared_entries
SELECT * EXCLUDE (entry_number, searchable) FROM prepared_entries WHERE searchable
