SELECT hour(paid_at)::INT AS paid_hour, declined, amount
FROM ${distinct_transactions}
WHERE paid_at IS NOT NULL AND declined IS NOT NULL AND amount IS NOT NULL
