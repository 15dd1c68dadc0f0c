SELECT feed, record_key, count(*) AS row_count, count(DISTINCT content) AS version_count, count(*) AS rows_with_lineage
FROM (
    SELECT 'facilities' AS feed, facility_id AS record_key, to_json(r) AS content FROM facilities r
    UNION ALL SELECT 'equipment_inventory', asset_id, to_json(r) FROM equipment_inventory r
    UNION ALL SELECT 'work_orders', work_order_id, to_json(r) FROM work_orders r
    UNION ALL SELECT 'manufacturer_contracts', contract_id, to_json(r) FROM manufacturer_contracts r
)
GROUP BY ALL
