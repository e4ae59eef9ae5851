-- Six-month monthly spend statistics as of 2024-08-31 (lower bound 2024-02-29).
WITH m AS (
  SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s
  FROM ledger WHERE type = 'Expense' AND date >= TIMESTAMP '2024-02-29 00:00:00' GROUP BY ALL)
SELECT user_id, category, AVG(CAST(s AS DOUBLE)) AS avg_spend, STDDEV_POP(CAST(s AS DOUBLE)) AS std_spend,
       CAST(MAX(s) AS DECIMAL(18,2)) AS max_spend
FROM m GROUP BY user_id, category
