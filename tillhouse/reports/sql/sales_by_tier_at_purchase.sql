SELECT month_start, loyalty_tier, count(DISTINCT line.customer_id) AS customers,
    count(DISTINCT transaction_id) AS orders, sum(total_amount) AS revenue
FROM dated_purchases AS line
LEFT JOIN customer_history AS held ON held.customer_id = line.customer_id
    AND valid_from <= transaction_timestamp AND (is_current OR transaction_timestamp < valid_to)
GROUP BY ALL
