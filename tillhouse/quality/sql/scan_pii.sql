WITH counts AS (
    SELECT column_name, count(text) AS scanned_values,
        count(*) FILTER (regexp_matches(text, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}', 'i')) AS email,
        count(*) FILTER (regexp_matches(text, '[0-9]([ ().-]{0,2}[0-9]){9}')) AS phone,
        count(*) FILTER (regexp_matches(text,
            '[0-9]( [a-z]+){1,3} (street|st|road|rd|avenue|ave|lane|way|boulevard|drive)([^a-z]|$)', 'i')) AS address
    FROM (
        SELECT * EXCLUDE (date_of_birth, signup_date, last_activity_date, is_active, marketing_opt_in, _ingested_at)
        FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT NULL::TEXT AS customer_id)
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name, info_type, scanned_values, matching_values
FROM counts UNPIVOT (matching_values FOR info_type IN (email, phone, address))
