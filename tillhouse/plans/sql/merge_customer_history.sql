WITH events AS (
    SELECT DISTINCT ON (customer_id, moment) *,
        if(is_deleted, NULL, to_json([loyalty_tier, city, country_code, is_active::TEXT])::TEXT) AS state
    FROM (
        SELECT *, _ingested_at AS moment, false AS is_deleted FROM tidy_customers WHERE tie = 1
        UNION ALL BY NAME
        SELECT *, committed_at AS moment FROM tidy_changes)
    WHERE moment IS NOT NULL
    ORDER BY change_id DESC),
changes AS (
    SELECT * FROM events QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY moment))
SELECT customer_id, moment AS valid_from, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS valid_to,
    valid_to IS NULL AS is_current, loyalty_tier, city, country_code, is_active
FROM changes
QUALIFY NOT is_deleted
