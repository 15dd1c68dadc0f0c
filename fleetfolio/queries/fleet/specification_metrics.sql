-- uses: asset_model
SELECT
    equipment_type, material_type,
    round(trunc(sum(weight_kg::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(weight_kg), 0), -1) / 100 AS average_weight_kg,
    round(trunc(sum((operating_temp_max_c - operating_temp_min_c)::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(operating_temp_max_c - operating_temp_min_c), 0), -1) / 100 AS avg_operating_temp_range_c
FROM asset_model
GROUP BY equipment_type, material_type
