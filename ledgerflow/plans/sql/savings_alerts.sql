-- August 2024 savings rate, severity and recommendation (users with income this month).
WITH t AS (
  SELECT user_id, COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
         COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp
  FROM ledger WHERE date >= TIMESTAMP '2024-08-01' GROUP BY user_id)
SELECT user_id, CAST(inc AS DECIMAL(18,2)) AS income, CAST(exp AS DECIMAL(18,2)) AS expenses,
  100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) AS savings_rate,
  CASE WHEN inc - exp < 0 THEN 'urgent' WHEN (inc - exp) * 5 < inc THEN 'warning'
       WHEN (inc - exp) * 10 > inc * 3 THEN 'positive' END AS severity,
  CASE WHEN (inc - exp) * 5 < inc THEN 'tighten' WHEN exp * 5 > inc * 4 THEN 'maintain' ELSE 'invest' END AS recommendation
FROM t WHERE inc > 0
