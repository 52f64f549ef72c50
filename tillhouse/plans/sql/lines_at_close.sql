-- The valid sale lines as they stood when November 2025 was closed.
SELECT *
FROM ranked_sales
WHERE _ingested_at IS NULL OR _ingested_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
QUALIFY age = min(age) OVER (PARTITION BY transaction_id, product_id) AND is_sale
