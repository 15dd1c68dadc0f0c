SELECT
    contract_id, manufacturer, end_date,
    (end_date - DATE '2026-02-17')::INTEGER AS days_left,
    contract_status AS stored_status,
    if(days_left < 0, 'Expired', if(days_left < 90, 'Expiring Soon', 'Active')) AS current_status,
    stored_status IS DISTINCT FROM current_status AS stale
FROM manufacturer_contracts
