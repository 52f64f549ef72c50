SELECT transaction_id, min(transaction_date) AS order_date, min(store_id) AS store_id,
    min(nullif(customer_id, '')) AS customer_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(total_amount) AS revenue, sum(discount_amount) AS discounts,
    ifnull(list(product_id ORDER BY product_id) FILTER (product_id IS NOT NULL), []) AS product_ids
FROM stg_transactions
GROUP BY transaction_id
