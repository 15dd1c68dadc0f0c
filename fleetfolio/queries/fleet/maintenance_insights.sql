-- uses: maintained_combinations
SELECT
    asset_id, model_number, equipment_type, manufacturer, serial_number, operational_status,
    facility_name, city, region,
    COLUMNS('^total_|_work_orders$|_repairs$|_count$|_wo$'),
    certification_id, certification_status, safety_rating, compliance_standards, risk_level,
    last_inspection_date, next_inspection_due, inspection_status, contract_status, sla_response_hours
FROM maintained_combinations
