-- Breakdown per (user, type, category) with the group's three largest rows nested, filters off.
WITH g AS (SELECT user_id, type, category, COUNT(*) AS count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
           FROM ledger GROUP BY ALL),
r AS (SELECT user_id, type, category, amount, date, note,
             ROW_NUMBER() OVER (PARTITION BY user_id, type, category ORDER BY amount DESC, id) AS rk FROM ledger),
t AS (SELECT user_id, type, category,
             LIST({'amount': amount, 'date': date, 'description': note} ORDER BY rk) AS tops
      FROM r WHERE rk <= 3 GROUP BY ALL)
SELECT g.user_id, g.type, g.category, g.count, g.total, COALESCE(t.tops, []) AS top_transactions
FROM g LEFT JOIN t USING (user_id, type, category)
