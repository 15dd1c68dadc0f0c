-- uses: asset_model
SELECT
    equipment_type, operational_status,
    sum(total_work_orders)::BIGINT AS total_work_orders,
    sum(open_work_orders)::BIGINT AS open_work_orders,
    sum(completed_work_orders)::BIGINT AS completed_work_orders,
    sum(emergency_repairs)::BIGINT AS emergency_repairs,
    sum(corrective_repairs)::BIGINT AS corrective_repairs,
    sum(preventive_maintenance_count)::BIGINT AS preventive_maintenance_count
FROM asset_model
GROUP BY equipment_type, operational_status
