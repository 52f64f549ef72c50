-- Every bronze product row with an id, numbered from the newest, overall and within its load time.
SELECT *,
    row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC, tie) AS age
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, _ingested_at ORDER BY
        product_name DESC, category_l1 DESC, category_l2 DESC, category_l3 DESC, brand DESC, supplier_id DESC,
        unit_cost DESC, list_price DESC, weight_kg DESC, is_active DESC, launch_date DESC, _source_system DESC) AS tie
    FROM raw_products
    WHERE product_id IS NOT NULL)
