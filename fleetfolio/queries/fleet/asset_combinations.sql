-- uses: decode_certificates
-- Each asset at its site with every certificate and contract; "governing" marks the preferred pair.
WITH certificates AS (
    SELECT
        manufacturer, equipment_type, certification_id, certification_status, safety_rating, material_type,
        weight_kg, operating_temp_min_c, operating_temp_max_c, compliance_standards,
        model_number AS certified_model_number, ip_rating AS certified_ip_rating, file_name AS certification_document,
        row_number() OVER (
            PARTITION BY manufacturer, equipment_type ORDER BY certification_id DESC, file_path DESC
        ) AS certificate_rank
    FROM decode_certificates
),
contracts AS (
    SELECT
        manufacturer, contract_id, contract_type, contract_status, sla_response_hours,
        annual_value_usd AS contract_annual_value_usd,
        row_number() OVER (
            PARTITION BY manufacturer
            ORDER BY end_date DESC, contract_id DESC, annual_value_usd DESC, contract_status DESC,
                contract_type DESC, sla_response_hours DESC
        ) AS contract_rank
    FROM manufacturer_contracts
),
assets AS (
    SELECT
        * RENAME (model_number AS inventory_model_number, ip_rating AS inventory_ip_rating),
        warranty_expiration - DATE '2026-02-17' AS warranty_days,
        next_inspection_due - DATE '2026-02-17' AS inspection_days
    FROM equipment_inventory
)
SELECT
    * EXCLUDE (warranty_days, inspection_days, square_footage, employee_count, opened_date, certificate_rank, contract_rank),
    if(warranty_days < 0, 'Expired', if(warranty_days < 90, 'Expiring Soon', 'Active')) AS warranty_status,
    if(inspection_days < 0, 'Overdue', if(inspection_days < 30, 'Due Soon', 'Current')) AS inspection_status,
    certification_id IS NOT NULL AS has_certification,
    greatest(certificate_rank, contract_rank, 1) = 1 AS governing
FROM assets
JOIN facilities USING (facility_id)
LEFT JOIN certificates USING (manufacturer, equipment_type)
LEFT JOIN contracts USING (manufacturer)
