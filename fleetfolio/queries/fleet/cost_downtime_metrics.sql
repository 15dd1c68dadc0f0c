-- uses: asset_model
SELECT
    manufacturer, equipment_type,
    round(sum(total_maintenance_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_maintenance_cost_usd,
    round(trunc(sum(total_maintenance_cost_usd::DECIMAL(24, 8)) * 1000)::HUGEINT
        // nullif(count(total_maintenance_cost_usd), 0), -1) / 1000 AS avg_maintenance_cost_per_asset_usd,
    round(sum(total_parts_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_parts_cost_usd,
    round(sum(total_labor_hours::DECIMAL(18, 2)), 1)::DOUBLE AS total_labor_hours,
    round(trunc(sum(avg_labor_hours_per_wo::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(avg_labor_hours_per_wo), 0), -1) / 100 AS avg_labor_hours_per_work_order,
    round(sum(total_downtime_hours::DECIMAL(18, 2)), 1)::DOUBLE AS total_downtime_hours
FROM asset_model
GROUP BY manufacturer, equipment_type
