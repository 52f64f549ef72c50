SELECT store_id, product_id, snapshot_date, inventory_status, stock_on_hand, stock_on_order, reorder_point,
    days_since_last_sale
FROM current_stock
WHERE inventory_status IN ('stockout', 'low_stock')
