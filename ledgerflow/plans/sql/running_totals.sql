-- Each row's user totals right after it was stored (id order).
SELECT id, user_id,
  CAST(COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END) OVER w, 0) AS DECIMAL(18,2)) AS income,
  CAST(COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END) OVER w, 0) AS DECIMAL(18,2)) AS expenses,
  CAST(COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END) OVER w, 0)
     - COALESCE(SUM(CASE WHEN type = 'Expense' THEN amount END) OVER w, 0) AS DECIMAL(18,2)) AS savings
FROM ledger WINDOW w AS (PARTITION BY user_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
