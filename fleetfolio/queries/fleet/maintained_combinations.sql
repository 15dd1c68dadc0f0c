-- uses: asset_combinations work_order_summary_stream
WITH joined AS (
    SELECT
        a.*,
        inventory_model_number AS model_number,
        coalesce(COLUMNS(w.* EXCLUDE (asset_id, last_completed_wo, next_scheduled_wo)), 0),
        last_completed_wo,
        next_scheduled_wo
    FROM asset_combinations a
    LEFT JOIN work_order_summary_stream w ON a.asset_id = w.asset_id
)
SELECT
    *,
    CASE
        WHEN certification_status = 'CONDITIONAL' THEN if(
            open_work_orders > 0,
            'HIGH RISK — Conditional cert with open work orders',
            'MEDIUM RISK — Conditional certification'
        )
        WHEN inspection_status = 'Overdue' THEN 'MEDIUM RISK — Overdue inspection'
        WHEN emergency_repairs >= 3 THEN 'ELEVATED — Frequent emergency repairs'
        ELSE 'NORMAL'
    END AS risk_level
FROM joined
