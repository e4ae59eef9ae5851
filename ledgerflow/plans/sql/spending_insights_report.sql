-- Seven-section all-time insight report per user (empty sections omitted).
WITH t AS (SELECT user_id, COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0) AS inc,
                  COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END), 0) AS exp FROM ledger GROUP BY user_id),
ig AS (SELECT user_id, category, SUM(amount) AS total FROM ledger WHERE type = 'Income' GROUP BY ALL),
iu AS (SELECT user_id, SUM(total) AS ut FROM ig GROUP BY user_id),
eg AS (SELECT user_id, category, SUM(amount) AS total FROM ledger WHERE type = 'Expense' GROUP BY ALL),
eu AS (SELECT user_id, SUM(total) AS ut FROM eg GROUP BY user_id),
e AS (SELECT * FROM ledger WHERE type = 'Expense'),
um AS (SELECT user_id, SUM(amount) AS us, COUNT(*) AS un FROM e GROUP BY user_id),
sl AS (SELECT user_id, CASE WHEN hour(date) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(date) BETWEEN 12 AND 17 THEN 'afternoon'
                            WHEN hour(date) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS slot,
              SUM(amount) AS ss, COUNT(*) AS sn FROM e WHERE date IS NOT NULL GROUP BY ALL),
rec AS (
  SELECT user_id, CASE WHEN (inc - exp) * 5 < inc THEN 'raise_savings' WHEN (inc - exp) * 2 > inc THEN 'invest_surplus' END AS code,
         CAST(NULL AS VARCHAR) AS category, 0 AS k FROM t WHERE inc > 0
  UNION ALL
  SELECT eg.user_id, 'reduce_category', eg.category, 1 FROM eg JOIN eu USING (user_id)
  WHERE eu.ut > 0 AND round_even(CAST(eg.total AS DECIMAL(38,10)) * 100 / eu.ut, 1) > 30),
s AS (
  SELECT user_id, 1 AS section_no, 'summary' AS section, 1 AS seq, 'savings_rate' AS code, CAST(NULL AS VARCHAR) AS item,
         CASE WHEN inc = 0 THEN 0.0 ELSE 100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) END AS value FROM t
  UNION ALL
  SELECT ig.user_id, 2, 'income', ROW_NUMBER() OVER (PARTITION BY ig.user_id ORDER BY ig.category COLLATE "C"), 'income_share',
         ig.category, round_even(100.0 * CAST(ig.total AS DOUBLE) / CAST(iu.ut AS DOUBLE), 1)
  FROM ig JOIN iu USING (user_id) WHERE iu.ut > 0
  UNION ALL
  SELECT eg.user_id, 3, 'expense', ROW_NUMBER() OVER (PARTITION BY eg.user_id ORDER BY eg.category COLLATE "C"), 'expense_share',
         eg.category, CASE WHEN eu.ut > 0 THEN round_even(100.0 * CAST(eg.total AS DOUBLE) / CAST(eu.ut AS DOUBLE), 1) END
  FROM eg JOIN eu USING (user_id)
  UNION ALL
  SELECT user_id, 4, 'savings', 1,
         CASE WHEN (inc - exp) * 2 >= inc THEN 'excellent' WHEN (inc - exp) * 10 >= inc * 3 THEN 'good'
              WHEN (inc - exp) * 5 >= inc THEN 'healthy' ELSE 'low' END, NULL,
         100.0 * CAST(inc - exp AS DOUBLE) / CAST(inc AS DOUBLE) FROM t WHERE inc > 0
  UNION ALL
  SELECT sl.user_id, 5, 'temporal',
         ROW_NUMBER() OVER (PARTITION BY sl.user_id ORDER BY CASE slot WHEN 'morning' THEN 0 WHEN 'afternoon' THEN 1 WHEN 'evening' THEN 2 ELSE 3 END),
         CASE WHEN ss * un * 10 > us * sn * 12 THEN 'higher' WHEN ss * un * 10 < us * sn * 8 THEN 'lower' ELSE 'typical' END,
         slot, CAST(ss AS DOUBLE) / sn FROM sl JOIN um USING (user_id)
  UNION ALL
  SELECT eg.user_id, 6, 'category', ROW_NUMBER() OVER (PARTITION BY eg.user_id ORDER BY eg.category COLLATE "C"), 'concentrated',
         eg.category, 100.0 * CAST(eg.total AS DOUBLE) / CAST(eu.ut AS DOUBLE)
  FROM eg JOIN eu USING (user_id) WHERE eu.ut > 0 AND eg.total * 10 > eu.ut * 3
  UNION ALL
  SELECT user_id, 7, 'recommendations', ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY k, category COLLATE "C"), code, category, NULL
  FROM rec WHERE code IS NOT NULL)
SELECT user_id, CAST(section_no AS INTEGER) AS section_no, section, CAST(seq AS INTEGER) AS seq, code, item, value FROM s
