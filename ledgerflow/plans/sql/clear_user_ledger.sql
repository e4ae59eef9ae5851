-- The ledger without users 1 and 2.
SELECT * FROM ledger WHERE user_id NOT IN (1, 2)
