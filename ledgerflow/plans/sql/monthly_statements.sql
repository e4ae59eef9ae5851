WITH signed AS (
    SELECT *, strftime(date, '%Y-%m') AS year_month,
           CASE type WHEN 'Income' THEN coalesce(amount, 0) WHEN 'Expense' THEN -coalesce(amount, 0)
                ELSE 0 END AS change
    FROM ledger
),
-- Undated rows sort first, so every statement's balance includes them.
lines AS (
    SELECT *, sum(change) OVER (PARTITION BY user_id ORDER BY date NULLS FIRST, id
                                ROWS UNBOUNDED PRECEDING) AS balance
    FROM signed
),
months AS (
    SELECT user_id, year_month,
           arg_min(balance - change, (date, id)) AS opening_balance,
           coalesce(sum(amount) FILTER (WHERE type = 'Income'), 0) AS income,
           coalesce(sum(amount) FILTER (WHERE type = 'Expense'), 0) AS expenses,
           list({'id': id, 'type': type, 'category': category, 'note': note, 'amount': amount,
                 'date': date, 'balance': balance} ORDER BY date, id) AS transactions
    FROM lines WHERE date IS NOT NULL
    GROUP BY user_id, year_month
),
groups AS (
    SELECT user_id, year_month, type, category, count(*) AS count, sum(amount) AS total,
           list({'amount': amount, 'date': date, 'description': note}
                ORDER BY amount DESC NULLS LAST, id)[1:3] AS top_transactions
    FROM signed WHERE date IS NOT NULL
    GROUP BY user_id, year_month, type, category
),
breakdowns AS (
    SELECT user_id, year_month,
           list({'type': type, 'category': category, 'count': count, 'total': total,
                 'top_transactions': top_transactions} ORDER BY type, category) AS breakdown
    FROM groups GROUP BY user_id, year_month
)
SELECT m.user_id, m.year_month, opening_balance, income, expenses,
       opening_balance + income - expenses AS closing_balance, transactions, breakdown
FROM months m JOIN breakdowns b
  ON m.user_id IS NOT DISTINCT FROM b.user_id AND m.year_month = b.year_month
