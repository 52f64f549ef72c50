SELECT * EXCLUDE (pairs), ((2000 * product_store_combos + pairs) // (2 * pairs))::DECIMAL(36, 0) * 0.1 AS pct
FROM (
    SELECT inventory_status, count(*) AS product_store_combos, sum(count(*)) OVER () AS pairs
    FROM current_stock
    GROUP BY inventory_status)
