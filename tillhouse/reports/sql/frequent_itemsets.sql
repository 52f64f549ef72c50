WITH RECURSIVE size AS (SELECT count(DISTINCT transaction_id) AS baskets FROM basket_items),
found AS (
    SELECT transaction_id, [product_id] AS product_ids FROM basket_items
    UNION ALL
    SELECT transaction_id, list_append(product_ids, product_id) AS longer
    FROM found JOIN basket_items USING (transaction_id), size
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(10, baskets / 1000))
SELECT product_ids, len(product_ids) AS set_size, count(*) AS orders, orders / baskets AS support
FROM found, size
WHERE set_size > 1
GROUP BY product_ids, baskets
