-- uses: asset_model
SELECT
    region, facility_type,
    count(*) AS total_assets,
    count(*) FILTER (operational_status = 'Active') AS active_assets,
    count(*) FILTER (operational_status = 'Under Maintenance') AS assets_under_maintenance,
    count(*) FILTER (operational_status = 'Decommissioned') AS decommissioned_assets
FROM asset_model
GROUP BY region, facility_type
