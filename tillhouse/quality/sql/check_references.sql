SELECT model, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'stg_transactions' AS model, product_id, store_id, nullif(customer_id, '') AS customer_id FROM stg_transactions
    UNION ALL SELECT 'stg_inventory', product_id, store_id, NULL FROM stg_inventory
) UNPIVOT (missing_id FOR column_name IN (product_id, store_id, customer_id))
WHERE CASE column_name
    WHEN 'product_id' THEN missing_id NOT IN (SELECT product_id FROM stg_products)
    WHEN 'store_id' THEN missing_id NOT IN (SELECT store_id FROM stg_stores)
    ELSE missing_id NOT IN (SELECT customer_id FROM ranked_customers) END
GROUP BY ALL
