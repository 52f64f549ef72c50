-- Every bronze customer row with an id, numbered from the newest, overall and within its load time.
SELECT *,
    row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, tie) AS age
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _ingested_at ORDER BY
        first_name DESC, last_name DESC, email DESC, phone DESC, date_of_birth DESC, gender DESC,
        address_line1 DESC, city DESC, state_province DESC, postal_code DESC, country_code DESC,
        loyalty_tier DESC, signup_date DESC, last_activity_date DESC, is_active DESC, marketing_opt_in DESC,
        _source_system DESC) AS tie
    FROM raw_customers
    WHERE customer_id IS NOT NULL)
