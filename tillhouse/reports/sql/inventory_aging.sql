SELECT store_id,
    CASE WHEN days_since_last_sale > 90 THEN 'dead' WHEN days_since_last_sale > 30 THEN 'slow'
        WHEN days_since_last_sale IS NOT NULL THEN 'fresh' ELSE 'unknown' END AS age_band,
    count(*) AS products, sum(stock_on_hand)::BIGINT AS units, ifnull(sum(stock_on_hand * unit_cost), 0) AS stock_value,
    count(*) - count(unit_cost) AS uncosted_products
FROM current_stock LEFT JOIN stg_products USING (product_id)
WHERE stock_on_hand > 0
GROUP BY ALL
