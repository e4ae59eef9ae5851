WITH spent AS (
    SELECT user_id, category, date_trunc('month', date) AS month, sum(amount) AS total
    FROM ledger
    WHERE type = 'Expense' AND date < TIMESTAMP '2024-08-01'
    GROUP BY ALL
),
months AS (
    SELECT user_id, category, unnest(generate_series(
        min(month), TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS month
    FROM spent
    GROUP BY user_id, category
),
series AS (
    SELECT m.user_id, m.category, year(m.month) * 12 + month(m.month) - 24296 AS x,
           CAST(coalesce(s.total, 0) AS DOUBLE) AS y
    FROM months m
    LEFT JOIN spent s ON s.user_id = m.user_id AND s.category = m.category AND s.month = m.month
)
-- 24296 is August 2024, so the intercept is the line's value there.
SELECT user_id, category, count(*) AS months, avg(y) AS avg_spend,
       regr_slope(y, x) AS monthly_change, greatest(regr_intercept(y, x), 0) AS forecast
FROM series
GROUP BY user_id, category
HAVING count(*) >= 3
