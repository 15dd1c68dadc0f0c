-- uses: asset_model
SELECT
    facility_name,
    count(*) AS total_assets,
    round(sum(total_maintenance_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_maintenance_cost_usd
FROM asset_model
GROUP BY facility_name
