SELECT customer_id, customer_segment AS old_segment,
    CASE
        WHEN spent >= 8000 AND idle <= 45 THEN 'vip_active'
        WHEN spent >= 8000 THEN 'vip_at_risk'
        WHEN spent >= 1500 AND idle <= 60 THEN 'loyal'
        WHEN orders >= 3 AND idle <= 120 THEN 'regular'
        WHEN orders >= 1 THEN 'occasional'
        ELSE 'prospect'
    END AS new_segment,
    lifetime_revenue, lifetime_orders, days_since_last_purchase
FROM dim_customer JOIN buyer_totals USING (customer_id)
WHERE new_segment <> old_segment
