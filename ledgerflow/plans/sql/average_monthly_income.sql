-- Mean monthly income over months with income; 0 for users without income.
WITH m AS (
  SELECT user_id, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s
  FROM ledger WHERE type = 'Income' AND date IS NOT NULL GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM ledger)
SELECT u.user_id, COALESCE((SELECT AVG(CAST(s AS DOUBLE)) FROM m WHERE m.user_id = u.user_id), 0.0) AS avg_income,
       (SELECT COUNT(*) FROM m WHERE m.user_id = u.user_id) AS income_months
FROM u
