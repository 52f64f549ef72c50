SELECT store_id, month_start,
    row_number() OVER (PARTITION BY store_id, month_start ORDER BY revenue DESC, product_id) AS position,
    product_id, product_name, units, revenue
FROM (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, product_id,
        sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
    FROM stg_transactions
    WHERE store_id || product_id || transaction_date IS NOT NULL
    GROUP BY ALL)
LEFT JOIN stg_products USING (product_id)
QUALIFY position <= 10
