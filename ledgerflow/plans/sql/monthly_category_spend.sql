-- Monthly expense series per (user, category).
SELECT user_id, category, strftime(date, '%Y-%m') AS year_month,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS count
FROM ledger WHERE type = 'Expense' AND date IS NOT NULL
GROUP BY user_id, category, strftime(date, '%Y-%m')
