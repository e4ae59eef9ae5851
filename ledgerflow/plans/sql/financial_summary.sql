-- All-time income, expenses, net savings and savings rate per user.
WITH t AS (
  SELECT user_id,
         COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
         COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp
  FROM ledger GROUP BY user_id)
SELECT user_id, CAST(inc AS DECIMAL(18,2)) AS total_income, CAST(exp AS DECIMAL(18,2)) AS total_expenses,
       CAST(inc - exp AS DECIMAL(18,2)) AS net_savings,
       CASE WHEN inc = 0 THEN 0.0 ELSE 100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) END AS savings_rate
FROM t
