SELECT stock.store_id, stock.product_id, stock_on_hand, ifnull(sum(quantity), 0)::BIGINT AS units_28d,
    28 * if(stock_on_hand < 0, 0, stock_on_hand) / nullif(units_28d, 0) AS days_of_supply
FROM current_stock AS stock
LEFT JOIN stg_transactions AS line ON line.store_id = stock.store_id AND line.product_id = stock.product_id
    AND transaction_date BETWEEN snapshot_date - 27 AND snapshot_date
GROUP BY stock.store_id, stock.product_id, stock_on_hand
