-- uses: asset_model
SELECT
    region, contract_status,
    round(sum(purchase_price_usd::DECIMAL(18, 2)), 2)::DOUBLE AS total_purchase_value_usd,
    round(trunc(sum(purchase_price_usd::DECIMAL(24, 8)) * 1000)::HUGEINT
        // nullif(count(purchase_price_usd), 0), -1) / 1000 AS avg_purchase_price_usd,
    sum(DISTINCT contract_annual_value_usd::DECIMAL(18, 2))::DOUBLE AS total_contract_value_usd
FROM asset_model
GROUP BY region, contract_status
