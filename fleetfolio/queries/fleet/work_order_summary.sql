SELECT
    asset_id,
    count(*) AS total_work_orders,
    count(*) FILTER (status = 'Completed') AS completed_work_orders,
    count(*) FILTER (status IN ('Open', 'In Progress')) AS open_work_orders,
    count(*) FILTER (work_order_type = 'Emergency Repair') AS emergency_repairs,
    count(*) FILTER (work_order_type = 'Corrective Repair') AS corrective_repairs,
    count(*) FILTER (work_order_type = 'Preventive Maintenance') AS preventive_maintenance_count,
    coalesce(round(sum(labor_hours::DECIMAL(18, 2)), 1)::DOUBLE, 0) AS total_labor_hours,
    coalesce(round(sum(parts_cost_usd::DECIMAL(18, 2)), 2)::DOUBLE, 0) AS total_parts_cost_usd,
    coalesce(round(sum(downtime_hours::DECIMAL(18, 2)), 1)::DOUBLE, 0) AS total_downtime_hours,
    coalesce(round(trunc(sum(labor_hours::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(labor_hours), 0), -1) / 100, 0) AS avg_labor_hours_per_wo,
    max(completed_date) FILTER (status = 'Completed') AS last_completed_wo,
    min(scheduled_date) FILTER (status = 'Open') AS next_scheduled_wo,
    count(*) FILTER (priority = 'Critical') AS critical_priority_count,
    count(*) FILTER (priority = 'High') AS high_priority_count
FROM work_orders
GROUP BY asset_id
