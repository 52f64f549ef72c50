SELECT grouping(channel, payment_method, currency_code) AS rolled_up, channel, payment_method, currency_code,
    count(*) AS line_count, count(DISTINCT transaction_id) AS orders,
    count(*) FILTER (discount_amount > 0) AS discounted_lines,
    sum(total_amount) AS revenue, sum(discount_amount) AS discounts
FROM stg_transactions
GROUP BY CUBE (channel, payment_method, currency_code)
HAVING count(*) > 0
