-- Without the hash key.
-- Percentages are worked out in whole numbers, because decimal division gives a double here.
SELECT * EXCLUDE (n, d),
    (sign(n) * sign(d) * (((abs(n) * 2000000000 + abs(d)) // (2 * abs(d)) + 50000) // 100000))::DECIMAL(36, 0) * 0.01
        AS margin_pct
FROM (
    SELECT line.* EXCLUDE (_ingested_at, _source_system),
        product_name, category_l1, category_l2, brand, unit_cost, price_tier,
        total_amount - quantity::DECIMAL(38, 0) * unit_cost AS gross_profit,
        store_name, store_type, city AS store_city, country_code AS store_country, region AS store_region,
        year(transaction_date) AS txn_year, month(transaction_date) AS txn_month,
        dayofweek(transaction_date) + 1 AS day_of_week, hour(timezone('UTC', transaction_timestamp)) AS hour_of_day,
        ifnull(isodow(transaction_date) > 5, false) AS is_weekend,
        (gross_profit * 10000)::HUGEINT AS n, nullif(total_amount::DECIMAL(38, 4) * 10000, 0)::HUGEINT AS d
    FROM stg_transactions AS line
    LEFT JOIN stg_stores USING (store_id)
    LEFT JOIN stg_products USING (product_id))
