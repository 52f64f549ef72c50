SELECT *, (SELECT count(*) FROM quality_tests WHERE model = table_name AND status = 'fail') AS failed_tests
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, ifnull(sum(lifetime_revenue), 0) AS revenue
    FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_store', count(*), NULL FROM dim_store
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fct_sales', count(*), ifnull(sum(total_amount), 0) FROM fct_sales
    UNION ALL SELECT 'fct_daily_sales', count(*), ifnull(sum(gross_revenue), 0)::DECIMAL(38, 4) FROM fct_daily_sales
    UNION ALL SELECT 'fct_inventory', count(*), NULL FROM fct_inventory)
