-- Prioritised actions from the savings rate and categories above 30% (rounded share).
WITH t AS (SELECT user_id, SUM(CASE WHEN type = 'Income' THEN amount ELSE 0 END) AS inc,
                  SUM(CASE WHEN type = 'Expense' THEN amount ELSE 0 END) AS exp FROM ledger GROUP BY user_id),
sav AS (SELECT user_id, CASE WHEN (inc - exp) * 5 < inc THEN 'high' WHEN (inc - exp) * 2 > inc THEN 'low' END AS priority,
               CASE WHEN (inc - exp) * 5 < inc THEN 'raise_savings' WHEN (inc - exp) * 2 > inc THEN 'invest_surplus' END AS code,
               CAST(NULL AS VARCHAR) AS category, 0 AS k FROM t WHERE inc > 0),
g AS (SELECT user_id, category, SUM(amount) AS total FROM ledger WHERE type = 'Expense' GROUP BY ALL),
u AS (SELECT user_id, SUM(total) AS ut FROM g GROUP BY user_id),
cat AS (SELECT g.user_id, 'high' AS priority, 'reduce_category' AS code, g.category, 1 AS k
        FROM g JOIN u USING (user_id) WHERE u.ut > 0 AND round_even(CAST(g.total AS DECIMAL(38,10)) * 100 / u.ut, 1) > 30),
r AS (SELECT * FROM sav WHERE code IS NOT NULL UNION ALL SELECT * FROM cat)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY k, category COLLATE "C") AS INTEGER) AS seq, priority, code, category FROM r
