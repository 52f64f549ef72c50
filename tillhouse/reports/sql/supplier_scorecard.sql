SELECT supplier_id, count(DISTINCT product_id) AS products, ifnull(sum(total_amount), 0) AS revenue,
    sum(total_amount - unit_cost * quantity) AS profit, count(stock_on_hand) AS snapshots,
    avg((stock_on_hand = 0)::INT) AS stockout_rate
FROM stg_products
LEFT JOIN (
    SELECT product_id, total_amount, quantity FROM stg_transactions
    UNION ALL BY NAME
    SELECT product_id, stock_on_hand FROM fct_inventory WHERE snapshot_date IS NOT NULL) USING (product_id)
GROUP BY supplier_id
