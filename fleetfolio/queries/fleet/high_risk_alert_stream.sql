-- uses: decode_certificates
SELECT work_order_id, asset_id, max(certification_id) AS certification_id
FROM work_orders
JOIN equipment_inventory USING (asset_id)
JOIN decode_certificates USING (manufacturer, equipment_type)
WHERE status IN ('Open', 'In Progress') AND certification_status = 'CONDITIONAL'
GROUP BY ALL
