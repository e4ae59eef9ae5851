-- Spending in the last 30 days (from 2024-08-01) against the 30 before (2024-07-02 to 2024-08-01).
WITH t AS (
  SELECT user_id,
    COALESCE(SUM(CASE WHEN type = 'Expense' AND date >= TIMESTAMP '2024-08-01' THEN amount END), 0) AS cur,
    COALESCE(SUM(CASE WHEN type = 'Expense' AND date >= TIMESTAMP '2024-07-02' AND date < TIMESTAMP '2024-08-01' THEN amount END), 0) AS prev
  FROM ledger GROUP BY user_id)
SELECT user_id, CAST(cur AS DECIMAL(18,2)) AS current, CAST(prev AS DECIMAL(18,2)) AS previous,
  CASE WHEN cur > 0 AND prev > 0 THEN 100.0 * CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS pct_change,
  CASE WHEN cur > 0 AND prev > 0 THEN
    CASE WHEN (cur - prev) * 10 > prev THEN 'up' WHEN (cur - prev) * 10 < -prev THEN 'down' ELSE 'flat' END END AS code
FROM t
