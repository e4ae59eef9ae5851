WITH known AS (
    SELECT user_id, type, note, amount, CAST(date AS DATE) AS day
    FROM (SELECT * FROM ledger UNION ALL SELECT * FROM ledger_bills)
    WHERE date IS NULL OR CAST(date AS DATE) <= DATE '2024-08-31'
),
paid AS (
    SELECT DISTINCT user_id, type, note, day, amount FROM known
    WHERE type IN ('Income', 'Expense') AND day IS NOT NULL AND amount > 0 AND note <> ''
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, type, note ORDER BY day, amount) AS gap
    FROM paid
),
runs AS (
    SELECT *, count(*) FILTER (WHERE gap > 35) OVER (
        PARTITION BY user_id, type, note ORDER BY day DESC, amount DESC) AS later_breaks
    FROM gaps
),
series AS (
    SELECT user_id, type, note, max(day) AS last_date, max_by(amount, day) AS amount
    FROM runs
    WHERE later_breaks = 0 OR (later_breaks = 1 AND gap > 35)
    GROUP BY user_id, type, note
    HAVING count(*) >= 3 AND max(amount) * 10 <= min(amount) * 11
       AND count(*) FILTER (WHERE gap < 25) = 0 AND max(day) >= DATE '2024-08-31' - 35
),
due AS (
    SELECT user_id, type, note, amount, CAST(last_date + to_months(CAST(n AS INTEGER)) AS DATE) AS due_date
    FROM series, range(1, 8) AS months(n)
    WHERE CAST(last_date + to_months(CAST(n AS INTEGER)) AS DATE)
          BETWEEN DATE '2024-09-01' AND DATE '2024-08-31' + 60
),
stored AS (
    SELECT user_id, sum(CASE type WHEN 'Income' THEN amount WHEN 'Expense' THEN -amount ELSE 0 END) AS net
    FROM known GROUP BY user_id
),
balances AS (
    SELECT due.*, CAST(coalesce(stored.net, 0) + sum(CASE due.type WHEN 'Income' THEN amount ELSE -amount END)
        OVER (PARTITION BY due.user_id ORDER BY due_date) AS DECIMAL(18, 2)) AS balance
    FROM due JOIN stored ON due.user_id IS NOT DISTINCT FROM stored.user_id
)
SELECT user_id, due_date, type, note, amount, balance, balance < 0 AS shortfall
FROM balances
