-- Share of expenses per category, half-even to one decimal; NULL when expenses are 0.
WITH g AS (SELECT user_id, category, SUM(amount) AS total, COUNT(*) AS n FROM ledger WHERE type = 'Expense' GROUP BY ALL),
u AS (SELECT user_id, SUM(total) AS ut FROM g GROUP BY user_id)
SELECT g.user_id, g.category, CAST(g.total AS DECIMAL(18,2)) AS total, g.n AS count,
       CASE WHEN u.ut > 0 THEN round_even(100.0 * CAST(g.total AS DOUBLE) / CAST(u.ut AS DOUBLE), 1) END AS percentage
FROM g JOIN u USING (user_id)
