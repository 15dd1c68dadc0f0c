-- uses: asset_model
WITH ranges AS (
SELECT
    equipment_type,
    round(trunc(sum((operating_temp_max_c - operating_temp_min_c)::DECIMAL(24, 8)) * 100)::HUGEINT
        // nullif(count(operating_temp_max_c - operating_temp_min_c), 0), -1) / 100 AS avg_operating_temp_range_c
FROM asset_model
GROUP BY equipment_type
)
SELECT (row_number() OVER (ORDER BY avg_operating_temp_range_c DESC, equipment_type NULLS FIRST))::INTEGER AS rank, *
FROM ranges
WHERE avg_operating_temp_range_c IS NOT NULL
QUALIFY rank <= 5
