SELECT transaction_id, product_id, transaction_date, store_id, customer_id, quantity, total_amount, gross_profit,
    category_l1, store_region
FROM fct_sales
