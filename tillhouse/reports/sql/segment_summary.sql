SELECT *, revenue::DOUBLE / nullif(orders, 0) AS revenue_per_order,
    revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT customer_segment, loyalty_tier, count(*) AS customers,
        count(*) FILTER (activity_status = 'active') AS active_customers,
        sum(lifetime_orders)::BIGINT AS orders, sum(lifetime_revenue) AS revenue
    FROM dim_customer
    GROUP BY ALL)
