SELECT 'facilities' AS feed, count(*) AS row_count FROM facilities
UNION ALL SELECT 'equipment_inventory', count(*) FROM equipment_inventory
UNION ALL SELECT 'work_orders', count(*) FROM work_orders
UNION ALL SELECT 'manufacturer_contracts', count(*) FROM manufacturer_contracts
