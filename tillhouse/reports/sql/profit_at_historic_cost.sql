SELECT line.product_id, count(*) AS line_count, sum(total_amount) AS revenue,
    sum(total_amount - known.unit_cost * quantity) AS historic_profit,
    sum(total_amount - latest.unit_cost * quantity) AS latest_profit,
    latest_profit - historic_profit AS restatement
FROM stg_transactions AS line
ASOF JOIN (SELECT * FROM ranked_products WHERE tie = 1 AND _ingested_at IS NOT NULL) AS known
    ON known.product_id = line.product_id AND known._ingested_at <= transaction_timestamp
JOIN stg_products AS latest ON latest.product_id = line.product_id
WHERE known.unit_cost + latest.unit_cost IS NOT NULL
GROUP BY line.product_id
