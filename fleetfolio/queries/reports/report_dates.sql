-- uses: report_contents table_rows
WITH printed AS (
    SELECT file_path, first(cell['Value'] ORDER BY table_index, row_index) AS report_date_text
    FROM table_rows
    WHERE lower(cell['Field']) = 'report date'
    GROUP BY ALL
)
SELECT
    file_path, report_date_text,
    CASE WHEN regexp_full_match(report_date_text, '\d{4}-\d\d-\d\d') AND report_date_text >= '0001'
        THEN try_cast(report_date_text AS DATE) END AS report_date
FROM report_contents LEFT JOIN printed USING (file_path)
