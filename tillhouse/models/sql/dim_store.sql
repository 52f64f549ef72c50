-- Without the hash key.
SELECT * EXCLUDE (address, state_province, timezone, close_date, manager_name, _ingested_at, _source_system),
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _updated_at
FROM stg_stores
