-- Rules are numbered by strictness: 1 nullify, 2 hash, 3 year_only.
WITH strictest AS (
    SELECT column_name, min(list_position(['nullify', 'hash', 'year_only'], masking_rule)) AS number
    FROM column_tags
    WHERE table_name = 'raw_customers'
    GROUP BY ALL)
SELECT
    CASE WHEN rule['customer_id'] IS NULL THEN customer_id
        WHEN rule['customer_id'] = 2 THEN sha256(customer_id) END AS customer_id,
    CASE WHEN rule['first_name'] IS NULL THEN first_name
        WHEN rule['first_name'] = 2 THEN sha256(first_name) END AS first_name,
    CASE WHEN rule['last_name'] IS NULL THEN last_name
        WHEN rule['last_name'] = 2 THEN sha256(last_name) END AS last_name,
    CASE WHEN rule['email'] IS NULL THEN email WHEN rule['email'] = 2 THEN sha256(email) END AS email,
    CASE WHEN rule['phone'] IS NULL THEN phone WHEN rule['phone'] = 2 THEN sha256(phone) END AS phone,
    CASE WHEN rule['date_of_birth'] IS NULL THEN date_of_birth
        WHEN rule['date_of_birth'] = 3 THEN date_trunc('year', date_of_birth)::DATE END AS date_of_birth,
    CASE WHEN rule['gender'] IS NULL THEN gender WHEN rule['gender'] = 2 THEN sha256(gender) END AS gender,
    CASE WHEN rule['address_line1'] IS NULL THEN address_line1
        WHEN rule['address_line1'] = 2 THEN sha256(address_line1) END AS address_line1,
    CASE WHEN rule['city'] IS NULL THEN city WHEN rule['city'] = 2 THEN sha256(city) END AS city,
    CASE WHEN rule['state_province'] IS NULL THEN state_province
        WHEN rule['state_province'] = 2 THEN sha256(state_province) END AS state_province,
    CASE WHEN rule['postal_code'] IS NULL THEN postal_code
        WHEN rule['postal_code'] = 2 THEN sha256(postal_code) END AS postal_code,
    CASE WHEN rule['country_code'] IS NULL THEN country_code
        WHEN rule['country_code'] = 2 THEN sha256(country_code) END AS country_code,
    CASE WHEN rule['loyalty_tier'] IS NULL THEN loyalty_tier
        WHEN rule['loyalty_tier'] = 2 THEN sha256(loyalty_tier) END AS loyalty_tier,
    CASE WHEN rule['signup_date'] IS NULL THEN signup_date
        WHEN rule['signup_date'] = 3 THEN date_trunc('year', signup_date)::DATE END AS signup_date,
    CASE WHEN rule['last_activity_date'] IS NULL THEN last_activity_date
        WHEN rule['last_activity_date'] = 3 THEN date_trunc('year', last_activity_date)::DATE END AS last_activity_date,
    CASE WHEN rule['is_active'] IS NULL THEN is_active END AS is_active,
    CASE WHEN rule['marketing_opt_in'] IS NULL THEN marketing_opt_in END AS marketing_opt_in,
    CASE WHEN rule['_ingested_at'] IS NULL THEN _ingested_at END AS _ingested_at,
    CASE WHEN rule['_source_system'] IS NULL THEN _source_system
        WHEN rule['_source_system'] = 2 THEN sha256(_source_system) END AS _source_system
FROM raw_customers, (SELECT map(list(column_name), list(number)) AS rule FROM strictest)
