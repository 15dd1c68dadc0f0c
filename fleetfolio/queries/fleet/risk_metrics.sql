-- uses: asset_model
SELECT
    region, city,
    count(*) FILTER (risk_level LIKE 'HIGH RISK%') AS high_risk_assets,
    count(*) FILTER (risk_level LIKE 'MEDIUM RISK%') AS medium_risk_assets,
    count(*) FILTER (risk_level LIKE 'ELEVATED%') AS elevated_risk_assets,
    sum(critical_priority_count)::BIGINT AS critical_priority_work_orders,
    sum(high_priority_count)::BIGINT AS high_priority_work_orders
FROM asset_model
GROUP BY region, city
