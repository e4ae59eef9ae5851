-- Three largest expense categories per user, ties by name.
SELECT user_id, CAST(rk AS INTEGER) AS rank, category, total FROM (
  SELECT user_id, category, CAST(SUM(amount) AS DECIMAL(18,2)) AS total,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY SUM(amount) DESC, category COLLATE "C") AS rk
  FROM ledger WHERE type = 'Expense' GROUP BY user_id, category)
WHERE rk <= 3
