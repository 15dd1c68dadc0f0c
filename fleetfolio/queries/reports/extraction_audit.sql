-- uses: certificate_catalog printed_certificates
-- reading archived_texts as landed_texts
WITH both_readings AS (
    SELECT 'extracted' AS side, * EXCLUDE (document_text, ingested_at) FROM certificate_catalog
    UNION ALL BY NAME
    SELECT 'printed' AS side, * FROM printed_certificates
),
as_text AS (SELECT COLUMNS(* EXCLUDE (file_name, num_pages, num_tables, num_figures))::VARCHAR FROM both_readings),
paired AS (
    SELECT
        file_path, field,
        max(value) FILTER (side = 'extracted') AS extracted,
        max(value) FILTER (side = 'printed') AS printed
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (side, file_path))))
    GROUP BY ALL
)
SELECT
    field,
    count(*) FILTER (extracted = printed) AS agree,
    count(*) FILTER (extracted != printed) AS differ,
    count(extracted) FILTER (printed IS NULL) AS only_extracted,
    count(printed) FILTER (extracted IS NULL) AS only_printed,
    count(*) FILTER (coalesce(extracted, printed) IS NULL) AS neither
FROM paired
GROUP BY ALL
