-- Calendar parts of every row.
SELECT id, user_id, CAST(date AS DATE) AS day, strftime(date, '%Y-%m') AS year_month,
       CAST(month(date) AS INTEGER) AS month, CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       CAST(hour(date) AS INTEGER) AS hour_of_day
FROM ledger
