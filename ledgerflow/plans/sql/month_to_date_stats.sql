-- August 2024 month-to-date statistics per expense category, with the month's income.
WITH cur AS (SELECT * FROM ledger WHERE date >= TIMESTAMP '2024-08-01 00:00:00'),
inc AS (SELECT user_id, SUM(amount) AS s FROM cur WHERE type = 'Income' GROUP BY user_id)
SELECT c.user_id, c.category, CAST(SUM(c.amount) AS DECIMAL(18,2)) AS current_spent, COUNT(*) AS count,
       MAX(c.amount) AS highest_amount,
       CAST(COALESCE(ANY_VALUE(inc.s), 0) AS DECIMAL(18,2)) AS total_income
FROM cur c LEFT JOIN inc ON inc.user_id = c.user_id
WHERE c.type = 'Expense' GROUP BY c.user_id, c.category
