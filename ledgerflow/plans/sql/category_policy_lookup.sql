-- Policy limit, percentages and tips per user expense category; derived limit where no policy row.
WITH cats AS (SELECT DISTINCT user_id, category FROM ledger WHERE type = 'Expense'),
h AS (SELECT user_id, category, SUM(s) AS ss, COUNT(*) AS m FROM (
        SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s
        FROM ledger WHERE type = 'Expense' AND date IS NOT NULL GROUP BY ALL) GROUP BY ALL),
pol AS (SELECT DISTINCT * FROM category_policy WHERE category IS NOT NULL),
d AS (SELECT * FROM category_policy WHERE category IS NULL LIMIT 1)
SELECT c.user_id, c.category, pol.category IS NULL AS is_default,
  CASE WHEN pol.category IS NOT NULL THEN CAST(pol.limit_amount AS DOUBLE)
       WHEN h.ss > 0 THEN 1.2 * CAST(h.ss AS DOUBLE) / h.m ELSE 5000.0 END AS limit_amount,
  COALESCE(pol.warning_pct, d.warning_pct) AS warning_pct, COALESCE(pol.critical_pct, d.critical_pct) AS critical_pct,
  COALESCE(pol.tips, d.tips) AS tips, COALESCE(pol.critical_tips, d.critical_tips) AS critical_tips
FROM cats c LEFT JOIN h USING (user_id, category) LEFT JOIN pol ON pol.category = c.category CROSS JOIN d
