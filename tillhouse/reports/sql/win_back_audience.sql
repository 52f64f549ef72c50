WITH favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, category_l1 AS favourite_category
    FROM (
        SELECT customer_id, category_l1, sum(total_amount) AS spent
        FROM stg_transactions JOIN stg_products USING (product_id)
        WHERE category_l1 <> ''
        GROUP BY ALL)
    ORDER BY spent DESC, category_l1)
SELECT customer_id, dim_customer.email, lifetime_revenue, days_since_last_purchase, favourite_category
FROM dim_customer
JOIN stg_customers USING (customer_id)
LEFT JOIN favourites USING (customer_id)
WHERE customer_segment = 'vip_at_risk' AND marketing_opt_in AND contains(dim_customer.email, '@')
