-- uses: asset_model
SELECT
    facility_name,
    count(*) FILTER (warranty_status = 'Expired') AS expired_warranties,
    count(*) FILTER (warranty_status = 'Expiring Soon') AS warranties_expiring_soon,
    count(*) FILTER (inspection_status = 'Overdue') AS overdue_inspections,
    count(*) FILTER (inspection_status = 'Due Soon') AS inspections_due_soon
FROM asset_model
GROUP BY facility_name
