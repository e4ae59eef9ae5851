-- Income, expenses, net and savings rate per (user, month).
WITH t AS (
  SELECT user_id, strftime(date, '%Y-%m') AS year_month,
    COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
    COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp
  FROM ledger WHERE date IS NOT NULL GROUP BY ALL)
SELECT user_id, year_month, CAST(inc AS DECIMAL(18,2)) AS income, CAST(exp AS DECIMAL(18,2)) AS expenses,
  CAST(inc - exp AS DECIMAL(18,2)) AS net_savings,
  CASE WHEN inc = 0 THEN 0.0 ELSE 100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) END AS savings_rate
FROM t
