-- uses: asset_model
SELECT
    CASE
        WHEN grouping(equipment_type) = 0 THEN 'equipment_type'
        WHEN grouping(manufacturer) = 0 THEN 'manufacturer'
        WHEN grouping(voltage_rating) = 0 THEN 'voltage_rating'
        WHEN grouping(certification_status) = 0 THEN 'certification_status'
        WHEN grouping(certified_ip_rating) = 0 THEN 'certified_ip_rating'
        WHEN grouping(safety_rating) = 0 THEN 'safety_rating'
        WHEN grouping(material_type) = 0 THEN 'material_type'
        WHEN grouping(compliance_standards) = 0 THEN 'compliance_standards'
        WHEN grouping(facility_name) = 0 THEN 'facility_name'
        WHEN grouping(city) = 0 THEN 'city'
        WHEN grouping(region) = 0 THEN 'region'
        WHEN grouping(facility_type) = 0 THEN 'facility_type'
        WHEN grouping(operational_status) = 0 THEN 'operational_status'
        WHEN grouping(warranty_status) = 0 THEN 'warranty_status'
        WHEN grouping(inspection_status) = 0 THEN 'inspection_status'
        WHEN grouping(contract_status) = 0 THEN 'contract_status'
        WHEN grouping(risk_level) = 0 THEN 'risk_level'
        ELSE 'total'
    END AS dimension,
    coalesce(
        equipment_type, manufacturer, voltage_rating, certification_status, certified_ip_rating,
        safety_rating, material_type, compliance_standards, facility_name, city, region, facility_type,
        operational_status, warranty_status, inspection_status, contract_status, risk_level
    ) AS dimension_value,
    count(*) AS total_assets,
    count(*) FILTER (operational_status = 'Active') AS active_assets,
    count(*) FILTER (operational_status = 'Under Maintenance') AS assets_under_maintenance,
    count(*) FILTER (operational_status = 'Decommissioned') AS decommissioned_assets,
    count(*) FILTER (has_certification) AS certified_assets,
    count(*) FILTER (NOT has_certification) AS uncertified_assets,
    count(*) FILTER (certification_status = 'PASS') AS certification_pass_count,
    count(*) FILTER (certification_status = 'CONDITIONAL') AS conditional_certification_count,
    round(10000 * count(*) FILTER (certification_status = 'PASS')
        // nullif(count(*) FILTER (has_certification), 0), -1) / 100 AS certification_pass_rate,
    round(sum(purchase_price_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_purchase_value_usd,
    round(trunc(sum(purchase_price_usd::DECIMAL(24, 8)) * 1000)::HUGEINT
        // nullif(count(purchase_price_usd), 0), -1) / 1000 AS avg_purchase_price_usd,
    sum(DISTINCT contract_annual_value_usd::DECIMAL(18, 2))::DOUBLE AS total_contract_value_usd,
    count(*) FILTER (warranty_status = 'Expired') AS expired_warranties,
    count(*) FILTER (warranty_status = 'Expiring Soon') AS warranties_expiring_soon,
    count(*) FILTER (inspection_status = 'Overdue') AS overdue_inspections,
    count(*) FILTER (inspection_status = 'Due Soon') AS inspections_due_soon,
    round(trunc(sum(weight_kg::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(weight_kg), 0), -1) / 100 AS average_weight_kg,
    round(trunc(sum((operating_temp_max_c - operating_temp_min_c)::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(operating_temp_max_c - operating_temp_min_c), 0), -1) / 100 AS avg_operating_temp_range_c,
    count(DISTINCT facility_name) AS distinct_facilities,
    count(DISTINCT manufacturer) AS distinct_manufacturers,
    sum(total_work_orders)::BIGINT AS total_work_orders,
    sum(open_work_orders)::BIGINT AS open_work_orders,
    sum(completed_work_orders)::BIGINT AS completed_work_orders,
    sum(emergency_repairs)::BIGINT AS emergency_repairs,
    sum(corrective_repairs)::BIGINT AS corrective_repairs,
    sum(preventive_maintenance_count)::BIGINT AS preventive_maintenance_count,
    round(sum(total_maintenance_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_maintenance_cost_usd,
    round(trunc(sum(total_maintenance_cost_usd::DECIMAL(24, 8)) * 1000)::HUGEINT
        // nullif(count(total_maintenance_cost_usd), 0), -1) / 1000 AS avg_maintenance_cost_per_asset_usd,
    round(sum(total_parts_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_parts_cost_usd,
    round(sum(total_labor_hours::DECIMAL(18, 2)), 1)::DOUBLE AS total_labor_hours,
    round(trunc(sum(avg_labor_hours_per_wo::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(avg_labor_hours_per_wo), 0), -1) / 100 AS avg_labor_hours_per_work_order,
    round(sum(total_downtime_hours::DECIMAL(18, 2)), 1)::DOUBLE AS total_downtime_hours,
    count(*) FILTER (risk_level LIKE 'HIGH RISK%') AS high_risk_assets,
    count(*) FILTER (risk_level LIKE 'MEDIUM RISK%') AS medium_risk_assets,
    count(*) FILTER (risk_level LIKE 'ELEVATED%') AS elevated_risk_assets,
    sum(critical_priority_count)::BIGINT AS critical_priority_work_orders,
    sum(high_priority_count)::BIGINT AS high_priority_work_orders
FROM asset_model
GROUP BY GROUPING SETS (
    (), equipment_type, manufacturer, voltage_rating, certification_status, certified_ip_rating,
    safety_rating, material_type, compliance_standards, facility_name, city, region, facility_type,
    operational_status, warranty_status, inspection_status, contract_status, risk_level
)
