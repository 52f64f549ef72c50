SELECT customer_id, _ingested_at AS valid_from,
    lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to,
    valid_to IS NULL AS is_current, loyalty_tier, city, country_code, is_active
FROM (
    SELECT *, (loyalty_tier, city, country_code, is_active) AS tracked
    FROM tidy_customers
    WHERE tie = 1 AND _ingested_at IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY _ingested_at))
