-- Amounts are whole ten-thousandths, so that halves round up exactly.
WITH sold AS (
    SELECT product_id, date_trunc('month', transaction_date)::DATE AS month_start, sum(quantity) AS q,
        (sum(total_amount) * 10000)::HUGEINT AS r
    FROM stg_transactions
    WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL),
paired AS (
    SELECT product_id, month_start, earlier.q AS q0, earlier.r AS r0, sold.q AS q1, sold.r AS r1
    FROM sold
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM sold) AS earlier
        USING (product_id, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM sold)),
summed AS (
    SELECT category_l1, month_start, sum(r0) AS r0_all, sum(r1) AS r1_all,
        sum(r1) FILTER (q0 IS NULL) AS r1_new, sum(r0) FILTER (q1 IS NULL) AS r0_gone,
        sum(r0) FILTER (q1 > 0) AS r0_both, sum(r1) FILTER (q0 > 0) AS r1_both,
        sum(q0) FILTER (q1 > 0) AS q0_both, sum(q1) FILTER (q0 > 0) AS q1_both,
        sum((2 * r0 * q1 + q0) // (2 * q0)) AS at_old_prices
    FROM paired LEFT JOIN stg_products USING (product_id)
    GROUP BY ALL)
SELECT category_l1, month_start,
    (coalesce(COLUMNS(* EXCLUDE (category_l1, month_start)), 0)::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4) AS "\0"
FROM (
    SELECT category_l1, month_start, r0_all AS previous_revenue, r1_all AS revenue,
        at_old_mix - r0_both AS volume_effect, at_old_prices - at_old_mix AS mix_effect,
        r1_both - at_old_prices AS price_effect, r1_new AS gained, -r0_gone AS lost
    FROM (SELECT *, (2 * r0_both * q1_both + q0_both) // (2 * q0_both) AS at_old_mix FROM summed))
