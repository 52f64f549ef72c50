-- Without the hash key.
SELECT * EXCLUDE (weight_kg, _ingested_at, _source_system),
    format('{} > {} > {}', category_l1, category_l2, category_l3) AS category_path,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _updated_at
FROM stg_products
