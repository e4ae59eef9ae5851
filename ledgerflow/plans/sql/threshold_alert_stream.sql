WITH limits AS (
    SELECT user_id, category, min(coalesce(dynamic_threshold, base_threshold)) AS limit_amount
    FROM category_thresholds GROUP BY user_id, category
),
spending AS (
    SELECT user_id, category, strftime(date, '%Y-%m') AS year_month, id, limit_amount,
           sum(amount) OVER (PARTITION BY user_id, category, strftime(date, '%Y-%m') ORDER BY id
                             ROWS UNBOUNDED PRECEDING) AS spent
    FROM ledger JOIN limits USING (user_id, category)
    WHERE type = 'Expense' AND date IS NOT NULL
)
SELECT user_id, category, year_month, id, spent, limit_amount
FROM spending
WHERE CAST(spent AS DOUBLE) > limit_amount
QUALIFY row_number() OVER (PARTITION BY user_id, category, year_month ORDER BY id) = 1
