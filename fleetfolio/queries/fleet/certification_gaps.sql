-- uses: asset_model
SELECT
    manufacturer, equipment_type,
    count(*) AS uncertified_assets,
    count(*) FILTER (operational_status = 'Active') AS active_assets,
    count(DISTINCT facility_id) AS facilities,
    sum(purchase_price_usd::DECIMAL(18, 2))::DOUBLE AS purchase_value_usd
FROM asset_model
WHERE NOT has_certification
GROUP BY ALL
