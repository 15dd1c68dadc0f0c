SELECT *
FROM work_orders
QUALIFY row_number() OVER (
    PARTITION BY work_order_id
    ORDER BY list_position(['Completed', 'Cancelled', 'In Progress', 'Open'], status),
        asset_id DESC, work_order_type DESC, priority DESC, status DESC, created_at DESC, scheduled_date DESC,
        completed_date DESC, technician_name DESC, description DESC, labor_hours DESC, parts_cost_usd DESC,
        downtime_hours DESC
) = 1
