SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS line_count,
    count(*) - count(unit_price) AS unpriced_lines, count(*) FILTER (abs(excess) >= 0.01) AS unbalanced_lines,
    ifnull(sum(excess) FILTER (excess >= 0.01), 0) AS overcharged,
    ifnull(-sum(excess) FILTER (excess <= -0.01), 0) AS undercharged
FROM (SELECT *, total_amount + discount_amount - tax_amount - quantity * unit_price AS excess FROM stg_transactions)
GROUP BY ALL
