SELECT
    date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start,
    facility_id,
    count(*) AS work_orders,
    count(*) FILTER (work_order_type = 'Emergency Repair') AS emergency_repairs,
    coalesce(round(sum(downtime_hours::DECIMAL(18, 2)), 1), 0)::DOUBLE AS downtime_hours
FROM work_orders
LEFT JOIN (SELECT asset_id, min(facility_id) AS facility_id FROM equipment_inventory GROUP BY ALL) USING (asset_id)
GROUP BY ALL
