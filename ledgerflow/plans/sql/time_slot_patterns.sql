-- Expense spend per part of day against the user's mean expense (all rows).
WITH e AS (SELECT * FROM ledger WHERE type = 'Expense'),
u AS (SELECT user_id, SUM(amount) AS us, COUNT(*) AS un FROM e GROUP BY user_id),
s AS (SELECT user_id, CASE WHEN hour(date) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(date) BETWEEN 12 AND 17 THEN 'afternoon'
                           WHEN hour(date) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS time_slot,
             SUM(amount) AS ss, COUNT(*) AS sn
      FROM e WHERE date IS NOT NULL GROUP BY ALL)
SELECT s.user_id, s.time_slot, CAST(ss AS DOUBLE) / sn AS avg_amount, CAST(ss AS DECIMAL(18,2)) AS total_spent, sn AS transaction_count,
  CASE WHEN ss * un * 10 > us * sn * 12 THEN 'higher' WHEN ss * un * 10 < us * sn * 8 THEN 'lower' ELSE 'typical' END AS code
FROM s JOIN u USING (user_id)
