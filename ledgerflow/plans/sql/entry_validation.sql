-- Entry-form rules: first failed rule, else the values to store.
WITH e AS (
  SELECT *, regexp_replace(replace(replace(amount, ',', ''), '₹', ''),
              '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0  -     　]+|[\t\n\x0b\f\r\x1c-\x1f \x85\xa0  -     　]+$', '', 'g') AS a
  FROM manual_entries),
p AS (SELECT *, CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(TRY_CAST(a AS DOUBLE) AS DECIMAL(38,10)) END AS v FROM e),
c AS (SELECT *, CASE WHEN type IS NULL OR type = '' THEN 'missing_type'
                     WHEN amount IS NULL OR amount = '' THEN 'missing_amount'
                     WHEN v IS NULL THEN 'invalid_amount'
                     WHEN v <= 0 THEN 'non_positive_amount'
                     WHEN type <> 'Income' AND (category IS NULL OR category = '') THEN 'missing_category'
                     WHEN type NOT IN ('Income', 'Expense') THEN 'invalid_type' END AS reject_code FROM p)
SELECT seq, user_id, reject_code,
  CASE WHEN reject_code IS NULL THEN type END AS type,
  CASE WHEN reject_code IS NULL THEN CASE WHEN type = 'Income' THEN 'Income' ELSE category END END AS category,
  CASE WHEN reject_code IS NULL THEN CASE WHEN type = 'Income' THEN '' ELSE COALESCE(subcategory, '') END END AS subcategory,
  CASE WHEN reject_code IS NULL THEN COALESCE(note, '') END AS note,
  CASE WHEN reject_code IS NULL THEN CAST(round(v, 2) AS DECIMAL(18,2)) END AS amount,
  CASE WHEN reject_code IS NULL THEN COALESCE(mode, 'manual') END AS mode,
  CASE WHEN reject_code IS NULL THEN date_trunc('second', submitted_at) END AS date
FROM c
