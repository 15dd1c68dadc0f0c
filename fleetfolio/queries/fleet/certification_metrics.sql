-- uses: asset_model
SELECT
    manufacturer,
    count(*) FILTER (has_certification) AS certified_assets,
    count(*) FILTER (NOT has_certification) AS uncertified_assets,
    count(*) FILTER (certification_status = 'PASS') AS certification_pass_count,
    count(*) FILTER (certification_status = 'CONDITIONAL') AS conditional_certification_count,
    round(10000 * count(*) FILTER (certification_status = 'PASS')
        // nullif(count(*) FILTER (has_certification), 0), -1) / 100 AS certification_pass_rate
FROM asset_model
GROUP BY manufacturer
