-- Ordered tips per user category, chosen by its budget status (as of 2024-08-31).
WITH s AS (
WITH cats AS (SELECT DISTINCT user_id, category FROM ledger WHERE type = 'Expense'),
cur AS (SELECT * FROM ledger WHERE date >= TIMESTAMP '2024-08-01'),
mtd AS (SELECT user_id, category, SUM(amount) AS s, COUNT(*) AS n, MAX(amount) AS hi FROM cur WHERE type = 'Expense' GROUP BY ALL),
inc AS (SELECT user_id, SUM(amount) AS s FROM cur WHERE type = 'Income' GROUP BY user_id),
mon AS (SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s, COUNT(*) AS n
        FROM ledger WHERE type = 'Expense' AND date IS NOT NULL GROUP BY ALL),
hist AS (SELECT user_id, category, SUM(s) AS ss, SUM(n) AS sn, COUNT(*) AS m, MAX(s) AS mx FROM mon GROUP BY ALL),
pol AS (SELECT DISTINCT * FROM category_policy WHERE category IS NOT NULL),
dpol AS (SELECT MAX(warning_pct) AS w, MAX(critical_pct) AS c FROM category_policy WHERE category IS NULL),
j AS (
  SELECT c.user_id, c.category, COALESCE(mtd.s, 0) AS spent, COALESCE(mtd.n, 0) AS cnt, COALESCE(mtd.hi, 0) AS hi,
         COALESCE(inc.s, 0) AS ti, hist.ss, hist.sn, hist.m, hist.mx,
         CASE WHEN pol.category IS NOT NULL THEN CAST(pol.limit_amount AS DOUBLE)
              WHEN hist.ss > 0 THEN 1.2 * CAST(hist.ss AS DOUBLE) / hist.m ELSE 5000.0 END AS lim,
         COALESCE(pol.warning_pct, dpol.w) AS w, COALESCE(pol.critical_pct, dpol.c) AS cr,
         COALESCE((SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'B' AND p.category = c.category),
                  (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'B' AND p.category IS NULL)) AS ab
  FROM cats c LEFT JOIN mtd USING (user_id, category) LEFT JOIN inc USING (user_id)
  LEFT JOIN hist USING (user_id, category) LEFT JOIN pol ON pol.category = c.category CROSS JOIN dpol),
b AS (SELECT *, CASE WHEN ti > 0 THEN CAST(ti * ab AS DOUBLE) ELSE lim END AS budget,
             CASE WHEN ti > 0 THEN spent * 100 / (ti * ab) END AS pct_exact FROM j),
p AS (SELECT *, CASE WHEN budget > 0 THEN COALESCE(pct_exact, 100.0 * CAST(spent AS DOUBLE) / budget) ELSE 0 END AS pct FROM b)
SELECT user_id, category, CAST(spent AS DECIMAL(18,2)) AS current_spent, cnt AS count, CAST(hi AS DECIMAL(18,2)) AS highest_amount,
  CAST(ti AS DECIMAL(18,2)) AS total_income, COALESCE(CAST(ss AS DOUBLE) / m, 0.0) AS avg_spend,
  COALESCE(CAST(round_even(CAST(sn AS DECIMAL(18,0)) / CAST(m AS DECIMAL(18,0)), 1) AS DOUBLE), 0.0) AS avg_transactions_rounded,
  COALESCE(CAST(mx AS DOUBLE), 0.0) AS max_monthly_spend, budget AS monthly_budget, CAST(pct AS DOUBLE) AS pct_used,
  CASE WHEN pct >= cr THEN 'critical' WHEN pct >= w THEN 'warning' WHEN pct >= 50 THEN 'notice' ELSE 'good' END AS status
FROM p
),
h AS (SELECT user_id, category, SUM(s) AS ss, SUM(n) AS sn, COUNT(*) AS m FROM (
        SELECT user_id, category, strftime(date, '%Y-%m') AS ym, SUM(amount) AS s, COUNT(*) AS n
        FROM ledger WHERE type = 'Expense' AND date IS NOT NULL GROUP BY ALL) GROUP BY ALL),
pol AS (SELECT DISTINCT * FROM category_policy WHERE category IS NOT NULL),
d AS (SELECT * FROM category_policy WHERE category IS NULL LIMIT 1),
j AS (
  SELECT s.user_id, s.category, s.status, s.current_spent AS c, s.count AS n, s.highest_amount AS hi, s.monthly_budget AS b,
         COALESCE(h.ss, 0) AS ss, COALESCE(h.sn, 0) AS sn, COALESCE(h.m, 0) AS m,
         COALESCE(pol.tips, d.tips) AS tips, COALESCE(pol.critical_tips, d.critical_tips) AS ctips
  FROM s LEFT JOIN h USING (user_id, category) LEFT JOIN pol ON pol.category = s.category CROSS JOIN d),
l AS (
  SELECT user_id, category, CASE
    WHEN status = 'critical' THEN ctips
         || CASE WHEN n * 2 * m > 3 * sn THEN ['frequent_transactions'] ELSE [] END
         || CASE WHEN CAST(hi AS DOUBLE) > 0.5 * b THEN ['large_transaction'] ELSE [] END
    WHEN status = 'warning' THEN tips || CASE WHEN c * m > ss THEN ['above_history'] ELSE [] END
    WHEN status = 'notice' THEN [tips[1]] || CASE WHEN n * 2 * m < sn THEN ['room_left'] ELSE [] END
    ELSE CASE WHEN c * 2 * m < ss THEN ['below_history'] ELSE [] END END AS t
  FROM j)
SELECT user_id, category, CAST(i AS INTEGER) AS seq, t[i] AS tip
FROM l, generate_series(1, len(t)) AS g(i)
