SELECT transaction_id, company_id, paid_at, amount FROM ${distinct_transactions} WHERE transaction_id ILIKE '%a7_c%'
