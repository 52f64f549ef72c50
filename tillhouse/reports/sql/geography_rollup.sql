SELECT (3 - bit_count(grouping(store_region, store_country, store_city)))::BIGINT AS level,
    store_region, store_country, store_city, count(DISTINCT transaction_id) AS orders,
    count(DISTINCT nullif(customer_id, '')) AS customers, sum(total_amount) AS revenue, sum(gross_profit) AS profit
FROM fct_sales
GROUP BY ROLLUP (store_region, store_country, store_city)
HAVING count(*) > 0
