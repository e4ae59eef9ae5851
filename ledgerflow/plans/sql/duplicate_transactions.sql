-- Rows whose every column but id repeats in another row, with the group's first id and size.
SELECT id, user_id, first_id, copies FROM (
  SELECT id, user_id,
    MIN(id) OVER (PARTITION BY user_id, type, category, subcategory, note, amount, mode, date) AS first_id,
    COUNT(*) OVER (PARTITION BY user_id, type, category, subcategory, note, amount, mode, date) AS copies
  FROM ledger)
WHERE copies > 1
