SELECT date_trunc('month', snapshot_date)::DATE AS month_start, category_l1,
    sum(greatest(stock_on_hand, 0) * unit_cost)::DOUBLE / count(DISTINCT snapshot_date) AS avg_stock_value,
    ifnull(sum(sold * unit_cost), 0) AS cost_of_sales, cost_of_sales::DOUBLE / nullif(avg_stock_value, 0) AS turnover
FROM stock_with_sales JOIN stg_products USING (product_id)
WHERE stock_on_hand IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY month_start, category_l1
