-- uses: equipment_360
SELECT DISTINCT
    asset_id, facility_name, manufacturer, equipment_type, inventory_ip_rating, certified_ip_rating, certification_id
FROM equipment_360
WHERE 'IP67' IN (inventory_ip_rating, certified_ip_rating)
