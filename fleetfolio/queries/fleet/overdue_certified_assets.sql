-- uses: asset_model
SELECT DISTINCT
    asset_id, facility_id, facility_name, manufacturer, equipment_type, operational_status, certification_id,
    next_inspection_due, (DATE '2026-02-17' - next_inspection_due)::INTEGER AS days_overdue
FROM asset_model
WHERE certification_status = 'PASS' AND days_overdue > 0
