WITH paid AS (
    SELECT DISTINCT user_id, note, CAST(date AS DATE) AS day, amount
    FROM (SELECT * FROM ledger UNION ALL SELECT * FROM ledger_bills)
    WHERE type = 'Expense' AND date IS NOT NULL AND amount > 0 AND note <> ''
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, note ORDER BY day, amount) AS gap
    FROM paid
),
runs AS (
    SELECT *, count(*) FILTER (WHERE gap > 35) OVER (
        PARTITION BY user_id, note ORDER BY day DESC, amount DESC) AS later_breaks
    FROM gaps
),
-- The first payment after the last break carries the break itself.
counted AS (
    SELECT * FROM runs WHERE later_breaks = 0 OR (later_breaks = 1 AND gap > 35)
)
SELECT user_id, note, count(*) AS payments, min(day) AS first_date, max(day) AS last_date,
       max_by(amount, day) AS last_amount,
       CAST(max(day) + INTERVAL 1 MONTH AS DATE) AS next_date
FROM counted
GROUP BY user_id, note
HAVING count(*) >= 3 AND max(amount) * 10 <= min(amount) * 11
   AND count(*) FILTER (WHERE gap < 25) = 0
