-- uses: asset_model
WITH members AS (SELECT DISTINCT region, asset_id FROM asset_model),
contracts AS (SELECT DISTINCT region, manufacturer, contract_id, contract_annual_value_usd AS value FROM asset_model),
reports AS (
    SELECT DISTINCT region, manufacturer, equipment_type, certification_id, certification_status
    FROM asset_model
    WHERE has_certification
)
SELECT
    region,
    count(*) AS distinct_assets,
    (SELECT round(sum(value::DECIMAL(18, 2)), 2)::DOUBLE
        FROM contracts c WHERE c.region IS NOT DISTINCT FROM m.region) AS contract_value_usd,
    (SELECT round(trunc(sum(labor_hours::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(labor_hours), 0), -1) / 100
        FROM work_orders JOIN members w USING (asset_id)
        WHERE w.region IS NOT DISTINCT FROM m.region) AS labor_hours_per_order,
    (SELECT round(10000 * count(*) FILTER (certification_status = 'PASS')
        // nullif(count(*), 0), -1) / 100
        FROM reports r WHERE r.region IS NOT DISTINCT FROM m.region) AS report_pass_rate
FROM members m
GROUP BY region
