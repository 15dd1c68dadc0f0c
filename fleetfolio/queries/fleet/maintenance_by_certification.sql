-- uses: asset_model
SELECT
    equipment_type,
    count(*) FILTER (certification_status = 'PASS') AS pass_assets,
    count(*) FILTER (certification_status = 'CONDITIONAL') AS conditional_assets,
    avg(total_work_orders) FILTER (certification_status = 'PASS') AS pass_mean_orders,
    avg(total_work_orders) FILTER (certification_status = 'CONDITIONAL') AS conditional_mean_orders,
    round(nullif(corr(total_work_orders, (certification_status = 'CONDITIONAL')::INTEGER), 'NaN'), 9) AS correlation
FROM asset_model
WHERE certification_status IN ('PASS', 'CONDITIONAL')
GROUP BY ALL
