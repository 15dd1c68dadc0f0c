-- uses: certificate_catalog report_dates test_result_summary
SELECT
    file_path, certification_id, manufacturer, equipment_type,
    report_date + 90 AS due_date,
    due_date < DATE '2026-02-17' AS overdue,
    ifnull(failed_tests, []) AS failed_tests,
    (SELECT count(DISTINCT asset_id) FROM equipment_inventory i
        WHERE i.manufacturer = c.manufacturer AND i.equipment_type = c.equipment_type) AS affected_assets
FROM certificate_catalog c
JOIN report_dates USING (file_path)
LEFT JOIN test_result_summary USING (file_path)
WHERE certification_status = 'CONDITIONAL'
