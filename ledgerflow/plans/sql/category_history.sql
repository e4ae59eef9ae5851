-- All-time monthly mean spend and count, and the peak month, per expense category.
WITH m AS (
  SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS amount, COUNT(*) AS n
  FROM ledger WHERE type = 'Expense' AND date IS NOT NULL GROUP BY ALL)
SELECT user_id, category, AVG(CAST(amount AS DOUBLE)) AS avg_spend, AVG(CAST(n AS DOUBLE)) AS avg_transactions,
       CAST(MAX(amount) AS DECIMAL(18,2)) AS max_monthly_spend, COUNT(*) AS months
FROM m GROUP BY user_id, category
