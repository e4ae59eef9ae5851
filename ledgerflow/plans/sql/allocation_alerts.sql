-- August 2024 spend per expense category against income x allocation A.
WITH cur AS (SELECT * FROM ledger WHERE date >= TIMESTAMP '2024-08-01'),
inc AS (SELECT user_id, SUM(amount) AS s FROM cur WHERE type = 'Income' GROUP BY user_id),
g AS (SELECT user_id, category, SUM(amount) AS amount FROM cur WHERE type = 'Expense' GROUP BY ALL),
b AS (
  SELECT g.user_id, g.category, g.amount,
    COALESCE(inc.s, 0) * COALESCE((SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category = g.category),
                                  (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category IS NULL)) AS budget
  FROM g LEFT JOIN inc USING (user_id))
SELECT user_id, category, CAST(amount AS DECIMAL(18,2)) AS amount, CAST(budget AS DOUBLE) AS budget,
  CASE WHEN amount > budget AND budget <> 0 THEN 100.0 * CAST(amount - budget AS DOUBLE) / CAST(budget AS DOUBLE) END AS pct_over,
  CASE WHEN amount > budget AND budget = 0 THEN 'no_income'
       WHEN amount > budget AND (amount - budget) * 2 > budget THEN 'urgent'
       WHEN amount > budget AND (amount - budget) * 5 > budget THEN 'warning'
       WHEN amount <= budget AND amount * 2 < budget THEN 'positive' END AS severity
FROM b
