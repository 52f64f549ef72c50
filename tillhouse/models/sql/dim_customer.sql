-- Without the hash key.
SELECT customer_id, first_name, last_name, email, city, country_code, loyalty_tier, signup_date, is_active,
    activity_status, days_since_signup,
    coalesce(orders, 0) AS lifetime_orders, coalesce(spent, 0) AS lifetime_revenue,
    coalesce(per_line, 0) AS avg_order_value, first_day AS first_purchase_date, last_day AS last_purchase_date,
    coalesce(idle, 9999) AS days_since_last_purchase, coalesce(online, 0) AS online_pct,
    CASE
        WHEN spent >= 5000 AND idle <= 30 THEN 'vip_active'
        WHEN spent >= 5000 THEN 'vip_at_risk'
        WHEN spent >= 1000 AND idle <= 60 THEN 'loyal'
        WHEN orders >= 3 AND idle <= 90 THEN 'regular'
        WHEN orders >= 1 THEN 'occasional'
        ELSE 'prospect'
    END AS customer_segment,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _updated_at
FROM stg_customers LEFT JOIN buyer_totals USING (customer_id)
