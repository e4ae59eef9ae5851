-- Ordered August 2024 advice per user: savings, category budget and month-over-month rows,
-- then the recommendation set; 'no_advice' for users without any row.
WITH cur AS (SELECT * FROM ledger WHERE date >= TIMESTAMP '2024-08-01'),
t AS (SELECT user_id, COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
             COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp FROM cur GROUP BY user_id),
sav AS (SELECT user_id,
          CASE WHEN inc - exp < 0 THEN 'urgent' WHEN (inc - exp) * 5 < inc THEN 'warning'
               WHEN (inc - exp) * 10 > inc * 3 THEN 'positive' END AS sev,
          100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) AS rate,
          CASE WHEN (inc - exp) * 5 < inc THEN 'tighten' WHEN exp * 5 > inc * 4 THEN 'maintain' ELSE 'invest' END AS rec
        FROM t WHERE inc > 0),
g AS (SELECT user_id, category, SUM(amount) AS amount FROM cur WHERE type = 'Expense' GROUP BY ALL),
b AS (SELECT g.user_id, g.category, g.amount,
        COALESCE(t.inc, 0) * COALESCE((SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category = g.category),
                                      (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category IS NULL)) AS budget
      FROM g LEFT JOIN t USING (user_id)),
al AS (SELECT user_id, category,
         CASE WHEN amount > budget AND budget <> 0 THEN 100.0 * CAST(amount - budget AS DOUBLE) / CAST(budget AS DOUBLE) END AS pct_over,
         CASE WHEN amount > budget AND budget = 0 THEN 'no_income'
              WHEN amount > budget AND (amount - budget) * 2 > budget THEN 'urgent'
              WHEN amount > budget AND (amount - budget) * 5 > budget THEN 'warning'
              WHEN amount <= budget AND amount * 2 < budget THEN 'positive' END AS severity FROM b),
m AS (SELECT user_id, category,
        SUM(CASE WHEN date >= TIMESTAMP '2024-08-01' THEN amount END) AS c,
        COALESCE(SUM(CASE WHEN date >= TIMESTAMP '2024-07-01' AND date < TIMESTAMP '2024-08-01' THEN amount END), 0) AS p
      FROM ledger WHERE type = 'Expense' GROUP BY ALL),
mom AS (SELECT user_id, category, 100.0 * CAST(c - p AS DOUBLE) / CAST(p AS DOUBLE) AS pct,
          CASE WHEN (c - p) * 10 > p * 3 THEN 'spend_up' WHEN (c - p) * 5 < -p THEN 'spend_down' END AS code
        FROM m WHERE c IS NOT NULL AND p > 0),
r AS (
  SELECT user_id, sev AS severity, 'savings_rate' AS code, CAST(NULL AS VARCHAR) AS category, rate AS value, 0 AS kind FROM sav WHERE sev IS NOT NULL
  UNION ALL SELECT user_id, severity, 'allocation', category, pct_over, 1 FROM al WHERE severity IS NOT NULL
  UNION ALL SELECT user_id, CASE WHEN code = 'spend_up' THEN 'warning' ELSE 'positive' END, code, category, pct, 2 FROM mom WHERE code IS NOT NULL
  UNION ALL SELECT user_id, 'recommendation', rec, NULL, NULL, 3 FROM sav),
a AS (SELECT * FROM r
      UNION ALL SELECT DISTINCT user_id, 'info', 'no_advice', NULL, NULL, 4 FROM ledger
      WHERE user_id NOT IN (SELECT user_id FROM r))
SELECT user_id,
  CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY
    CASE severity WHEN 'urgent' THEN 1 WHEN 'no_income' THEN 2 WHEN 'warning' THEN 3 WHEN 'positive' THEN 4
                  WHEN 'recommendation' THEN 5 ELSE 6 END,
    CASE WHEN kind = 0 THEN 0 ELSE 1 END, category COLLATE "C" NULLS FIRST, kind) AS INTEGER) AS seq,
  severity, code, category, value
FROM a
