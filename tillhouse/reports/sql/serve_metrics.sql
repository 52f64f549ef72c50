WITH sold AS (
    SELECT year, quarter, week_of_year, store_region, customer_segment, category_path, quantity, total_amount,
        transaction_id
    FROM fct_sales
    LEFT JOIN dim_date ON date_day = transaction_date
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_product USING (product_id)),
counted AS (
    SELECT year, week_of_year, category_path,
        if(snapshot_date = max(snapshot_date) OVER (PARTITION BY year, week_of_year, category_path),
            stock_on_hand, NULL) AS closing
    FROM fct_inventory
    LEFT JOIN dim_date ON date_day = snapshot_date
    LEFT JOIN dim_product USING (product_id))
SELECT request::BIGINT AS request, year, quarter, week_of_year, store_region, customer_segment, category_path,
    units::BIGINT AS units, revenue, orders, closing_stock::BIGINT AS closing_stock
FROM (
    SELECT 1 AS request, year, week_of_year, store_region, sum(quantity) AS units FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 2 AS request, year, quarter, customer_segment, category_path, sum(total_amount) AS revenue,
        count(DISTINCT transaction_id) AS orders
    FROM sold GROUP BY ALL
    UNION ALL BY NAME
    SELECT 3 AS request, year, week_of_year, category_path, sum(quantity) AS units, sum(closing) AS closing_stock
    FROM (SELECT * FROM sold UNION ALL BY NAME SELECT * FROM counted) GROUP BY ALL)
