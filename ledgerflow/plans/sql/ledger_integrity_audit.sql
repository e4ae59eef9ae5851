-- Every schema violation in the stored ledger, users and thresholds.
SELECT 'ledger' AS table_name, 'duplicate_id' AS check_code, id AS row_id FROM ledger
  WHERE id IN (SELECT id FROM ledger WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL SELECT 'app_users', 'duplicate_id', id FROM app_users
  WHERE id IN (SELECT id FROM app_users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL SELECT 'ledger', 'null_required', id FROM ledger
  WHERE user_id IS NULL OR type IS NULL OR category IS NULL OR amount IS NULL
UNION ALL SELECT 'app_users', 'null_required', id FROM app_users WHERE username IS NULL OR email IS NULL
UNION ALL SELECT 'category_thresholds', 'null_required', id FROM category_thresholds
  WHERE user_id IS NULL OR category IS NULL OR base_threshold IS NULL
UNION ALL SELECT 'ledger', 'invalid_type', id FROM ledger WHERE type NOT IN ('Income', 'Expense')
UNION ALL SELECT 'ledger', 'unknown_user', id FROM ledger
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL SELECT 'category_thresholds', 'unknown_user', id FROM category_thresholds
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL SELECT 'app_users', 'duplicate_username', id FROM app_users
  WHERE username IN (SELECT username FROM app_users WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1)
UNION ALL SELECT 'app_users', 'duplicate_email', id FROM app_users
  WHERE email IN (SELECT email FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL SELECT 'category_thresholds', 'duplicate_threshold', id FROM category_thresholds t
  WHERE (user_id, category) IN (SELECT (user_id, category) FROM category_thresholds
                                WHERE user_id IS NOT NULL AND category IS NOT NULL
                                GROUP BY user_id, category HAVING COUNT(*) > 1)
