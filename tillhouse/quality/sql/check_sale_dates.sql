SELECT store_id, fault, count(*) AS failing_rows, sum(total_amount) AS revenue,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM stg_transactions
LEFT JOIN (SELECT store_id, open_date, close_date FROM tidy_stores WHERE age = 1) USING (store_id),
LATERAL (VALUES
    ('undated', transaction_date IS NULL),
    ('outside_calendar', year(transaction_date) NOT BETWEEN 2020 AND 2027),
    ('before_opening', transaction_date < open_date),
    ('after_closing', transaction_date > close_date),
    ('far_from_timestamp', abs(transaction_date - timezone('UTC', transaction_timestamp)::DATE) > 1)) AS tests(fault, fails)
WHERE fails
GROUP BY ALL
