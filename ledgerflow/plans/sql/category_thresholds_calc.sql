-- Base (average monthly income x allocation A) and dynamic (mean + 1.5 sd) thresholds as of 2024-08-31.
WITH m AS (
  SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s
  FROM ledger WHERE type = 'Expense' AND date >= TIMESTAMP '2024-02-29 00:00:00' GROUP BY ALL),
st AS (SELECT user_id, category, AVG(CAST(s AS DOUBLE)) AS a, STDDEV_POP(CAST(s AS DOUBLE)) AS sd FROM m GROUP BY ALL),
im AS (SELECT user_id, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s
       FROM ledger WHERE type = 'Income' AND date IS NOT NULL GROUP BY ALL),
inc AS (SELECT user_id, AVG(CAST(s AS DOUBLE)) AS ai FROM im GROUP BY user_id)
SELECT st.user_id, st.category,
  COALESCE(inc.ai, 0.0) * CAST(COALESCE(
      (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category = st.category),
      (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category IS NULL)) AS DOUBLE) AS base_threshold,
  st.a + 1.5 * st.sd AS dynamic_threshold, st.a AS avg_monthly_spend, st.sd AS std_monthly_spend
FROM st LEFT JOIN inc USING (user_id)
