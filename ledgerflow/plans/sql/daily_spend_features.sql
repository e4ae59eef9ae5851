-- Per (user, day) expense profile; sample deviation, 0 for a one-row day.
SELECT user_id, CAST(date AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(18,2)) AS daily_total,
       COUNT(*) AS transaction_count, AVG(CAST(amount AS DOUBLE)) AS avg_amount,
       COALESCE(STDDEV_SAMP(CAST(amount AS DOUBLE)), 0.0) AS amount_std
FROM ledger WHERE type = 'Expense' AND date IS NOT NULL GROUP BY ALL
