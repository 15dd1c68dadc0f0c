-- uses: table_cells
-- Each body row with a map from header to the leftmost cell under it.
SELECT file_path, table_index, row_index, map_from_entries(list((header, value))) AS cell
FROM (
    SELECT file_path, table_index, row_index, header, arg_min(value, column_index) AS value
    FROM table_cells
    WHERE header IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
