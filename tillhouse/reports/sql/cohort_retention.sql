WITH members AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated_purchases
    GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(total_amount) AS revenue
FROM dated_purchases JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
