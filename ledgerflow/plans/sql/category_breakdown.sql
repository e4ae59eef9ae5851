-- Count and total per (user, type, category) with all filters off.
SELECT user_id, type, category, COUNT(*) AS count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM ledger GROUP BY user_id, type, category
