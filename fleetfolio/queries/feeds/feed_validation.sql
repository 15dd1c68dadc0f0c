-- uses: ingest_operational_feeds
SELECT feed, record_key, 'repeated_row' AS problem, f.row_count - version_count AS row_count
FROM ingest_operational_feeds f WHERE f.row_count > version_count
UNION ALL
SELECT feed, record_key, 'conflicting_key', version_count FROM ingest_operational_feeds WHERE version_count > 1
UNION ALL
SELECT 'equipment_inventory', asset_id, 'unknown_facility', count(*)
FROM equipment_inventory ANTI JOIN facilities USING (facility_id) GROUP BY asset_id
UNION ALL
SELECT 'work_orders', work_order_id, 'unknown_asset', count(*)
FROM work_orders ANTI JOIN equipment_inventory USING (asset_id) GROUP BY work_order_id
