SELECT transaction_id, company_id, paid_at, amount
FROM ${distinct_transactions}
ORDER BY md5('42:' || transaction_id), transaction_id
LIMIT 100
