-- Display form of every row.
SELECT id, user_id, date, type, category,
  (CASE WHEN type = 'Income' THEN '+' ELSE '-' END) || CAST(amount AS VARCHAR) AS signed_amount,
  CASE WHEN note IS NULL OR note = '' THEN '-' ELSE note END AS note_text,
  CASE WHEN subcategory IS NULL OR subcategory = '' THEN '-' ELSE subcategory END AS subcategory_text
FROM ledger
