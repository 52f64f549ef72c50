-- The products of each order.
SELECT transaction_id, product_id
FROM stg_transactions
WHERE product_id IS NOT NULL
