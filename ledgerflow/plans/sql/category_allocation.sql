-- Profile A and B allocation per distinct (user, expense category), default row when unnamed.
WITH c AS (SELECT DISTINCT user_id, category FROM ledger WHERE type = 'Expense')
SELECT c.user_id, c.category,
  COALESCE((SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category = c.category),
           (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'A' AND p.category IS NULL)) AS allocation_a,
  COALESCE((SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'B' AND p.category = c.category),
           (SELECT MAX(allocation) FROM allocation_policy p WHERE p.profile = 'B' AND p.category IS NULL)) AS allocation_b
FROM c
