-- uses: printed_labels
SELECT
    file_path, file_name, num_pages, num_tables, num_figures,
    printed['model number'] AS model_number,
    printed['rated voltage'] AS rated_voltage,
    printed['rated watts'] AS rated_watts,
    printed['components'] AS components
FROM printed_labels
WHERE suffix(file_path, '.doc')
