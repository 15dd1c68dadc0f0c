-- uses: asset_model
SELECT
    (3 - grouping(region) - grouping(facility_name) - grouping(equipment_type))::INTEGER AS depth,
    region, facility_name, equipment_type,
    count(*) AS total_assets,
    round(10000 * count(*) FILTER (certification_status = 'PASS')
        // nullif(count(*) FILTER (has_certification), 0), -1) / 100 AS certification_pass_rate,
    sum(DISTINCT contract_annual_value_usd::DECIMAL(18, 2))::DOUBLE AS total_contract_value_usd,
    count(DISTINCT manufacturer) AS distinct_manufacturers,
    round(sum(total_maintenance_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_maintenance_cost_usd,
    count(*) FILTER (risk_level LIKE 'HIGH RISK%') AS high_risk_assets
FROM asset_model
WHERE operational_status = 'Active'
GROUP BY ROLLUP (region, facility_name, equipment_type)
