SELECT today.store_id, today.product_id, count(*) AS days_compared, ifnull(sum(sold), 0)::BIGINT AS units_sold,
    sum(before.stock_on_hand - today.stock_on_hand - ifnull(sold, 0))::BIGINT AS missing_units,
    missing_units * max(unit_cost) AS missing_value
FROM stg_inventory AS today
JOIN stg_inventory AS before ON (before.store_id, before.product_id) = (today.store_id, today.product_id)
    AND before.snapshot_date = today.snapshot_date - 1
JOIN stock_with_sales AS sales ON (sales.store_id, sales.product_id) = (today.store_id, today.product_id)
    AND sales.snapshot_date = today.snapshot_date
LEFT JOIN stg_products ON stg_products.product_id = today.product_id
WHERE today.stock_on_hand >= 0 AND before.stock_on_hand >= 0
    AND today.last_received_date IS DISTINCT FROM today.snapshot_date
GROUP BY today.store_id, today.product_id
