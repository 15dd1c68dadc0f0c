-- uses: work_order_summary
SELECT
    *,
    (85 * total_labor_hours::DECIMAL(18, 2) + total_parts_cost_usd::DECIMAL(18, 2))::DOUBLE AS total_maintenance_cost_usd
FROM work_order_summary
