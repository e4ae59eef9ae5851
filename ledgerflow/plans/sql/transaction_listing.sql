-- Every row with its per-user position, newest first, undated last, ties by id.
SELECT id, user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY date DESC NULLS LAST, id) AS position,
       type, category, note, amount, date
FROM ledger
