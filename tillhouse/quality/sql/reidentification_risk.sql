WITH sized AS (
    SELECT country_code, count(*) OVER (PARTITION BY country_code, year(date_of_birth), gender, postal_code) AS size,
        count(*) OVER (PARTITION BY country_code) AS everyone
    FROM stg_customers)
SELECT country_code,
    CASE WHEN size >= 10 THEN '10_or_more' WHEN size >= 5 THEN '5_to_9' WHEN size > 1 THEN '2_to_4' ELSE 'alone' END
        AS crowd_size,
    round(sum(1 / size))::BIGINT AS crowds, count(*) AS customers, count(*) / max(everyone) AS share
FROM sized
GROUP BY ALL
