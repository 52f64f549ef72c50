WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT transaction_id) FROM basket_items) / (orders_a * orders_b) AS lift
FROM counted AS a JOIN counted AS b USING (transaction_id)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 5
