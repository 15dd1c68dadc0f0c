WITH priced AS (
    SELECT u.*, p.pricing['default'] AS price
    FROM billing_usage u
    LEFT JOIN list_prices p
        ON (p.sku_name, p.cloud) = (u.sku_name, u.cloud)
        AND p.price_start_time <= u.usage_start_time
        AND ifnull(u.usage_start_time < p.price_end_time, true)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY price_start_time DESC, price DESC) = 1
)
SELECT
    usage_metadata.dlt_pipeline_id AS workload_id,
    date_trunc('month', usage_date)::DATE AS usage_month,
    sku_name,
    sum(usage_quantity)::DECIMAL(28, 4) AS total_quantity,
    round(sum(usage_quantity::DECIMAL(28, 4) * ifnull(price, 0)), 2)::DECIMAL(28, 2) AS cost_usd,
    count(*) FILTER (price IS NULL) AS unpriced_rows
FROM priced
GROUP BY ALL
