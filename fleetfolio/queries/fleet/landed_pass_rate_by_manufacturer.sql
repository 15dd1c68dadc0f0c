-- uses: asset_model
-- reading certificate_catalog_refresh as decode_certificates
-- reading landed_texts as landed_excerpts
SELECT
    manufacturer,
    count(*) AS total_assets,
    count(*) FILTER (has_certification) AS certified_assets,
    count(*) FILTER (certification_status = 'PASS') AS certification_pass_count,
    round(10000 * count(*) FILTER (certification_status = 'PASS')
        // nullif(count(*) FILTER (has_certification), 0), -1) / 100 AS certification_pass_rate
FROM asset_model
GROUP BY manufacturer
