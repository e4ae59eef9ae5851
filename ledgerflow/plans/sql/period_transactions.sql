-- Rows in each of the six periods relative to 2024-08-31.
WITH p(period, lo, hi) AS (VALUES
  ('today', TIMESTAMP '2024-08-31', NULL), ('this_month', TIMESTAMP '2024-08-01', NULL),
  ('previous_month', TIMESTAMP '2024-07-01', TIMESTAMP '2024-08-01'), ('last_30_days', TIMESTAMP '2024-08-01', NULL),
  ('previous_30_days', TIMESTAMP '2024-07-02', TIMESTAMP '2024-08-01'), ('last_6_months', TIMESTAMP '2024-02-29', NULL))
SELECT p.period, l.id, l.user_id, l.type, l.category, l.amount, l.date
FROM ledger l JOIN p ON l.date >= p.lo AND (p.hi IS NULL OR l.date < p.hi)
