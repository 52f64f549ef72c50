SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'not_null_total_amount' AS test_name, 'fct_sales' AS model, count(*) - count(total_amount) AS failing_rows
    FROM fct_sales
    UNION ALL SELECT 'unique_customer_id', 'dim_customer', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_product_id', 'dim_product', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values_region', 'fct_sales', count(*)
    FROM fct_sales WHERE ifnull(store_region, '') NOT IN ('AMERICAS', 'EMEA', 'APAC')
    UNION ALL SELECT 'accepted_values_channel', 'fct_sales', count(*)
    FROM fct_sales WHERE ifnull(channel, '') NOT IN ('online', 'in_store', 'mobile_app'))
