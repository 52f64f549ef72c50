WITH points AS (
    SELECT product_id, ln((unit_price * quantity - discount_amount)::DOUBLE / quantity) AS log_price,
        ln(quantity) AS log_units
    FROM stg_transactions
    WHERE unit_price * quantity > discount_amount),
centred AS (
    SELECT product_id, log_price - avg(log_price) OVER alike AS x, log_units - avg(log_units) OVER alike AS y
    FROM points
    WINDOW alike AS (PARTITION BY product_id))
SELECT category_l1, category_l2, count(*) AS line_count, count(DISTINCT product_id) AS products,
    if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred JOIN stg_products USING (product_id)
GROUP BY ALL
