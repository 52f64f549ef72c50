SELECT store_id, product_id, count(*) FILTER (stock_on_hand = 0) AS stockout_days,
    count(*) FILTER (stock_on_hand > 0) AS in_stock_days,
    ifnull(sum(taken) FILTER (stock_on_hand > 0), 0) AS in_stock_revenue,
    stockout_days * in_stock_revenue::DOUBLE / nullif(in_stock_days, 0) AS lost_revenue
FROM stock_with_sales
GROUP BY store_id, product_id
HAVING stockout_days > 0
