-- August 2024 expense categories against July 2024.
WITH t AS (
  SELECT user_id, category,
    SUM(CASE WHEN date >= TIMESTAMP '2024-08-01' THEN amount END) AS cur,
    COALESCE(SUM(CASE WHEN date >= TIMESTAMP '2024-07-01' AND date < TIMESTAMP '2024-08-01' THEN amount END), 0) AS prev
  FROM ledger WHERE type = 'Expense' GROUP BY ALL)
SELECT user_id, category, CAST(cur AS DECIMAL(18,2)) AS current, CAST(prev AS DECIMAL(18,2)) AS previous,
  CASE WHEN prev > 0 THEN 100.0 * CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS pct_change,
  CASE WHEN prev > 0 THEN CASE WHEN (cur - prev) * 10 > prev * 3 THEN 'spend_up'
                               WHEN (cur - prev) * 5 < -prev THEN 'spend_down' END END AS code
FROM t WHERE cur IS NOT NULL
