SELECT customer_id, orders AS lifetime_orders, spent AS lifetime_revenue, last_day AS last_purchase_date,
    CASE
        WHEN spent >= 5000 AND idle <= 30 THEN 'vip_active'
        WHEN spent >= 5000 THEN 'vip_at_risk'
        WHEN spent >= 1000 AND idle <= 60 THEN 'loyal'
        WHEN orders >= 3 AND idle <= 90 THEN 'regular'
        WHEN orders >= 1 THEN 'occasional'
        ELSE 'prospect'
    END AS customer_segment
FROM buyer_totals
