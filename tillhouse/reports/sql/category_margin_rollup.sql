WITH groups AS (
    SELECT (3 - bit_count(grouping(category_l1, category_l2, category_l3)))::BIGINT AS level,
        category_l1, category_l2, category_l3, count(DISTINCT transaction_id) AS orders, sum(quantity)::BIGINT AS units,
        sum(total_amount) AS revenue, sum(total_amount - unit_cost * quantity) AS profit
    FROM stg_transactions LEFT JOIN stg_products USING (product_id)
    GROUP BY ROLLUP (category_l1, category_l2, category_l3)
    HAVING count(*) > 0)
SELECT child.*, 100 * child.profit::DOUBLE / nullif(child.revenue, 0) AS margin_pct,
    child.revenue::DOUBLE / nullif(parent.revenue, 0) AS parent_share
FROM groups AS child
LEFT JOIN groups AS parent ON parent.level = child.level - 1
    AND parent.category_l1 IS NOT DISTINCT FROM if(parent.level >= 1, child.category_l1, NULL)
    AND parent.category_l2 IS NOT DISTINCT FROM if(parent.level >= 2, child.category_l2, NULL)
