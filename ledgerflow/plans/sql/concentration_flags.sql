-- Expense categories above 30% of the user's expenses.
WITH g AS (SELECT user_id, category, SUM(amount) AS total FROM ledger WHERE type = 'Expense' GROUP BY ALL),
u AS (SELECT user_id, SUM(total) AS ut FROM g GROUP BY user_id)
SELECT g.user_id, g.category, 100.0 * CAST(g.total AS DOUBLE) / CAST(u.ut AS DOUBLE) AS percentage
FROM g JOIN u USING (user_id) WHERE u.ut > 0 AND g.total * 10 > u.ut * 3
