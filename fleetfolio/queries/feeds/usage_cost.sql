WITH recent AS (
    FROM billing_usage
    WHERE usage_metadata.dlt_pipeline_id = '00000000-5eed-4000-8000-00000000a001' AND usage_date >= DATE '2025-11-19'
),
current_prices AS (SELECT sku_name, cloud, pricing['default'] AS price FROM list_prices WHERE price_end_time IS NULL)
SELECT
    usage_date, sku_name, billing_origin_product, usage_unit,
    sum(usage_quantity)::DECIMAL(28, 4) AS total_quantity,
    round(sum(usage_quantity::DECIMAL(28, 4) * ifnull(price, 0)), 2)::DECIMAL(28, 2) AS estimated_cost_usd
FROM recent LEFT JOIN current_prices USING (sku_name, cloud)
GROUP BY ALL
