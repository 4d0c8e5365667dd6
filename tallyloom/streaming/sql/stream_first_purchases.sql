SELECT user_id, transaction_id, paid_at, product_ids
FROM ${distinct_transactions} JOIN ${first_purchase_flags} USING (user_id, transaction_id)
WHERE is_first
