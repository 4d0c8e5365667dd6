SELECT transaction_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY paid_at NULLS LAST, transaction_id) = 1 AS is_first
FROM ${distinct_transactions}
WHERE user_id IS NOT NULL
