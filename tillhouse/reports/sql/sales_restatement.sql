SELECT ifnull(was.transaction_id, now.transaction_id) AS transaction_id, ifnull(was.product_id, now.product_id) AS product_id,
    CASE WHEN was.transaction_id IS NULL THEN 'added' WHEN now.transaction_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    was.transaction_date AS old_date, now.transaction_date AS new_date,
    was.total_amount AS old_total, now.total_amount AS new_total,
    ifnull(new_total, 0)::DECIMAL(38, 4) - ifnull(old_total, 0) AS revenue_change
FROM (SELECT * FROM lines_at_close WHERE transaction_date < DATE '2025-12-01') AS was
FULL JOIN (SELECT * FROM stg_transactions WHERE transaction_date < DATE '2025-12-01') AS now
    ON was.transaction_id = now.transaction_id AND was.product_id IS NOT DISTINCT FROM now.product_id
WHERE (was.transaction_date, was.store_id, was.customer_id, was.quantity, was.total_amount)
    IS DISTINCT FROM (now.transaction_date, now.store_id, now.customer_id, now.quantity, now.total_amount)
