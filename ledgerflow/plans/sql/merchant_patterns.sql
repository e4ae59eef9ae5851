-- Spend and visit frequency per (user, merchant type) over expense rows.
WITH t AS (SELECT user_id, amount, CAST(date AS DATE) AS d, CASE
    WHEN regexp_matches(lower(COALESCE(note, '')), 'amazon|flipkart|myntra|swiggy|zomato') THEN 'online'
    WHEN regexp_matches(lower(COALESCE(note, '')), 'store|shop|market|mall') THEN 'retail'
    WHEN regexp_matches(lower(COALESCE(note, '')), 'restaurant|cafe|food|dining') THEN 'food'
    WHEN regexp_matches(lower(COALESCE(note, '')), 'uber|ola|metro|bus|train') THEN 'transport'
    WHEN regexp_matches(lower(COALESCE(note, '')), 'electricity|water|gas|internet') THEN 'utility'
    ELSE 'other' END AS merchant_type FROM ledger WHERE type = 'Expense'),
g AS (SELECT user_id, merchant_type, COUNT(*) AS n, SUM(amount) AS s, CAST(SUM(amount) * 100 AS HUGEINT) AS cents,
             COUNT(DISTINCT d) AS days FROM t GROUP BY ALL),
-- mean in cents, rounded half-even on exact integers
q AS (SELECT *, cents // n AS qc, cents % n AS rc FROM g)
SELECT user_id, merchant_type, n AS total_transactions,
  (qc + CASE WHEN 2 * rc > n OR (2 * rc = n AND qc % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS avg_amount, CAST(s AS DECIMAL(18,2)) AS total_spent, days AS unique_days,
  CASE WHEN days > 0 THEN CAST(n AS DOUBLE) / days ELSE 0.0 END AS frequency,
  CASE WHEN days > 0 AND n * 2 > days * 3 THEN 'high' WHEN days > 0 AND n * 2 > days THEN 'medium' ELSE 'low' END AS risk_level
FROM q
