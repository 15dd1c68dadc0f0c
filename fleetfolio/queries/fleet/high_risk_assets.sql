-- uses: maintenance_insights
SELECT DISTINCT
    asset_id, facility_name, manufacturer, equipment_type, certification_id,
    open_work_orders, next_scheduled_wo, total_maintenance_cost_usd
FROM maintenance_insights
WHERE risk_level LIKE 'HIGH RISK%'
