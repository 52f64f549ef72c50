SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT customer_id, DATE '2026-01-01' - max(transaction_date) AS recency_days,
        count(DISTINCT transaction_id) AS frequency, sum(total_amount) AS monetary
    FROM dated_purchases
    GROUP BY ALL)
