-- The nested top rows of every breakdown group as one feed per user, newest first.
WITH r AS (SELECT user_id, type, category, amount, date, note,
                  ROW_NUMBER() OVER (PARTITION BY user_id, type, category ORDER BY amount DESC, id) AS rk FROM ledger)
SELECT user_id, type, category, CAST(rk AS INTEGER) AS top_rank, amount, date, note AS description,
       ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY date DESC NULLS LAST, amount DESC, type COLLATE "C",
                          category COLLATE "C", rk) AS position
FROM r WHERE rk <= 3
