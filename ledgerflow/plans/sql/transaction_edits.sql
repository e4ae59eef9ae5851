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
           max_by(subcategory, seq) FILTER (WHERE subcategory IS NOT NULL) AS subcategory,
           max_by(note, seq) FILTER (WHERE note IS NOT NULL) AS note,
           max_by(money, seq) FILTER (WHERE money IS NOT NULL) AS amount,
           max_by(mode, seq) FILTER (WHERE mode IS NOT NULL) AS mode
    FROM applied
    GROUP BY id
)
SELECT l.id, l.user_id, coalesce(e.type, l.type) AS type, coalesce(e.category, l.category) AS category,
       coalesce(e.subcategory, l.subcategory) AS subcategory, coalesce(e.note, l.note) AS note,
       coalesce(e.amount, l.amount) AS amount, coalesce(e.mode, l.mode) AS mode, l.date
FROM ledger l LEFT JOIN edits e USING (id)
