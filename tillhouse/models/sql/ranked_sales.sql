-- Every bronze sale row, numbered from the newest version of its line. Nulls sort last.
SELECT *, coalesce(transaction_id IS NOT NULL AND quantity > 0 AND total_amount >= 0, false) AS is_sale,
    row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY
        _ingested_at DESC, transaction_date DESC, transaction_timestamp DESC, store_id DESC, customer_id DESC,
        quantity DESC, unit_price DESC, discount_amount DESC, tax_amount DESC, total_amount DESC,
        payment_method DESC, channel DESC, currency_code DESC, _source_system DESC) AS age
FROM raw_transactions
