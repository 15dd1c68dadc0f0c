-- uses: asset_model
SELECT
    equipment_type, voltage_rating,
    count(DISTINCT facility_name) AS distinct_facilities,
    count(DISTINCT manufacturer) AS distinct_manufacturers
FROM asset_model
GROUP BY equipment_type, voltage_rating
