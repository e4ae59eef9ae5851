-- All-time totals, three largest expense categories, 30-day trend and the 20% savings check.
WITH t AS (SELECT user_id, COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
                  COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp,
                  COALESCE(SUM(CASE WHEN type = 'Expense' AND date >= TIMESTAMP '2024-08-01' THEN amount END), 0) AS cur,
                  COALESCE(SUM(CASE WHEN type = 'Expense' AND date >= TIMESTAMP '2024-07-02' AND date < TIMESTAMP '2024-08-01' THEN amount END), 0) AS prev
           FROM ledger GROUP BY user_id),
c AS (SELECT user_id, category, SUM(amount) AS total FROM ledger WHERE type = 'Expense' GROUP BY ALL),
r AS (SELECT user_id, category, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY total DESC, category COLLATE "C") AS rk FROM c),
top AS (SELECT user_id, LIST(category ORDER BY rk) AS cats FROM r WHERE rk <= 3 GROUP BY user_id)
SELECT t.user_id, CAST(inc AS DECIMAL(18,2)) AS total_income, CAST(exp AS DECIMAL(18,2)) AS total_expenses,
  CAST(inc - exp AS DECIMAL(18,2)) AS net_savings,
  CASE WHEN inc = 0 THEN 0.0 ELSE 100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) END AS savings_rate,
  COALESCE(top.cats, []) AS top_categories,
  CASE WHEN cur > 0 AND prev > 0 THEN
    CASE WHEN (cur - prev) * 10 > prev THEN 'up' WHEN (cur - prev) * 10 < -prev THEN 'down' ELSE 'flat' END END AS trend_code,
  CASE WHEN cur > 0 AND prev > 0 THEN 100.0 * CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS pct_change,
  CASE WHEN inc > 0 AND (inc - exp) * 5 < inc THEN 'below_target' WHEN inc > 0 THEN 'on_target' END AS savings_check
FROM t LEFT JOIN top USING (user_id)
