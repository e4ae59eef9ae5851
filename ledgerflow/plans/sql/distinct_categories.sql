-- Categories each user has used.
SELECT DISTINCT user_id, category FROM ledger
