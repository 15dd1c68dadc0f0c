-- uses: asset_combinations decode_certificates
SELECT
    manufacturer, equipment_type,
    count(*) FILTER (governing) AS asset_rows,
    (SELECT count(*) FROM decode_certificates c
        WHERE c.manufacturer = v.manufacturer AND c.equipment_type = v.equipment_type) AS certificates,
    (SELECT count(*) FROM manufacturer_contracts c WHERE c.manufacturer = v.manufacturer) AS contracts,
    count(*) AS view_rows
FROM asset_combinations v
GROUP BY manufacturer, equipment_type
HAVING view_rows > asset_rows
