SELECT *, false AS inserted FROM ${distinct_transactions}
UNION ALL BY NAME
SELECT transaction_id, card_id, company_id, user_id, lat, longitude, amount, declined, true AS inserted
FROM ${payments_csv_load}
WHERE status = 'loaded' AND transaction_id NOT IN (SELECT transaction_id FROM card_transactions)
