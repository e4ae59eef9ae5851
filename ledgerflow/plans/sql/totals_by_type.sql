-- Per (user, type) totals with all dashboard filters off.
SELECT user_id, type, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM ledger GROUP BY user_id, type
