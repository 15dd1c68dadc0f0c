-- uses: asset_model
SELECT
    certification_status,
    count(*) AS total_assets,
    count(*) FILTER (manufacturer = 'Quorvane Industrial' AND equipment_type = 'Soft Start Cabinet') AS selected_assets
FROM asset_model
WHERE facility_id = 'FAC-001'
GROUP BY ALL
