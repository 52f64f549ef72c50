SELECT day::DATE AS date_day, strftime(day, '%Y%m%d') AS date_key, year(day) AS year, quarter(day) AS quarter,
    month(day) AS month, strftime(day, '%U')::BIGINT AS week_of_year, dayofweek(day) + 1 AS day_of_week,
    monthname(day) AS month_name, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(day)
