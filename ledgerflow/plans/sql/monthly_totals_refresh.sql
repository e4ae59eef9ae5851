WITH cleaned AS (
    SELECT r.*, trim(replace(replace(r.amount, ',', ''), '₹', '')) AS number
    FROM edit_requests r JOIN ledger l ON l.id = r.id AND l.user_id = r.user_id
),
applied AS (
    SELECT *, CAST(CASE WHEN amount IS NOT NULL THEN number END AS DECIMAL(18, 2)) AS money
    FROM cleaned
    WHERE coalesce(type IN ('Income', 'Expense'), TRUE)
      AND coalesce(category <> '', TRUE)
      AND (amount IS NULL
           OR (regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(number AS DOUBLE) > 0))
),
edits AS (
    SELECT id,
           max_by(type, seq) FILTER (WHERE type IS NOT NULL) AS type,
           max_by(category, seq) FILTER (WHERE category IS NOT NULL) AS category,
           max_by(money, seq) FILTER (WHERE money IS NOT NULL) AS amount
    FROM applied
    GROUP BY id
),
changed AS (
    SELECT l.user_id, coalesce(e.type, l.type) AS type, coalesce(e.category, l.category) AS category,
           coalesce(e.amount, l.amount) AS amount, l.date
    FROM ledger l LEFT JOIN edits e USING (id)
    WHERE NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.id = l.id AND d.user_id = l.user_id)
    UNION ALL
    SELECT user_id, type, category, amount, date FROM ledger_bills
)
SELECT user_id, coalesce(strftime(date, '%Y-%m'), 'undated') AS year_month, type, category,
       count(*) AS count, CAST(sum(amount) AS DECIMAL(18, 2)) AS total
FROM changed
GROUP BY ALL
