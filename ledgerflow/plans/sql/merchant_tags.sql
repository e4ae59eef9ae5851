-- Merchant type from note keywords, first group wins.
WITH t AS (SELECT id, user_id, lower(COALESCE(note, '')) AS n FROM ledger)
SELECT id, user_id, mt AS merchant_type, mt = 'online' AS is_online FROM (
  SELECT id, user_id, CASE
    WHEN regexp_matches(n, 'amazon|flipkart|myntra|swiggy|zomato') THEN 'online'
    WHEN regexp_matches(n, 'store|shop|market|mall') THEN 'retail'
    WHEN regexp_matches(n, 'restaurant|cafe|food|dining') THEN 'food'
    WHEN regexp_matches(n, 'uber|ola|metro|bus|train') THEN 'transport'
    WHEN regexp_matches(n, 'electricity|water|gas|internet') THEN 'utility'
    ELSE 'other' END AS mt FROM t)
