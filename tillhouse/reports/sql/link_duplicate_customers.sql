WITH RECURSIVE contacts AS (
    SELECT *
    FROM (
        SELECT customer_id, email AS contact FROM stg_customers WHERE contains(email, '@')
        UNION ALL
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM stg_customers WHERE len(contact) >= 7)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
reachable AS (
    SELECT customer_id, customer_id AS other FROM stg_customers
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN contacts AS mine ON mine.customer_id = other
    JOIN contacts AS theirs USING (contact))
SELECT customer_id, min(other) AS identity_id, count(*) AS accounts
FROM reachable
GROUP BY ALL
