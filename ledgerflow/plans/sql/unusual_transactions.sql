WITH spent AS (
    SELECT id, user_id, category, date, amount, CAST(amount * 100 AS HUGEINT) AS cents
    FROM ledger WHERE type = 'Expense' AND date IS NOT NULL
),
judged AS (
    SELECT *, count(*) OVER earlier AS n, sum(cents) OVER earlier AS s, sum(cents * cents) OVER earlier AS q
    FROM spent
    WINDOW earlier AS (PARTITION BY user_id, category ORDER BY date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT id, user_id, category, date, amount, n AS earlier_count, s / n / 100 AS avg_amount,
       s / n / 100 + 1.5 * sqrt(CAST(n * q - s * s AS DOUBLE)) / n / 100 AS limit_amount
FROM judged
WHERE n >= 10 AND n * cents > s
  AND 4 * CAST(n * cents - s AS HUGEINT) * CAST(n * cents - s AS HUGEINT) > 9 * CAST(n * q - s * s AS HUGEINT)
