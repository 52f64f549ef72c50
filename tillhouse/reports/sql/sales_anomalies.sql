-- Amounts are in ten-thousandths, which doubles hold exactly.
WITH centred AS (
    SELECT *, dayofweek(transaction_date) AS weekday, (revenue * 10000)::DOUBLE AS amount,
        median(amount) OVER (PARTITION BY store_id, weekday) AS usual
    FROM store_days)
SELECT store_id, transaction_date, revenue, usual / 10000 AS usual_revenue,
    0.6745 * (amount - usual) / nullif(median(abs(amount - usual)) OVER alike, 0) AS score
FROM centred
WINDOW alike AS (PARTITION BY store_id, weekday)
QUALIFY count(*) OVER alike >= 8 AND abs(score) > 3.5
