-- Dated snapshots with what their store sold of the product on that day.
SELECT *
FROM fct_inventory
LEFT JOIN (
    SELECT transaction_date AS snapshot_date, store_id, product_id, sum(quantity) AS sold, sum(total_amount) AS taken
    FROM stg_transactions
    GROUP BY ALL) USING (snapshot_date, store_id, product_id)
WHERE snapshot_date IS NOT NULL
