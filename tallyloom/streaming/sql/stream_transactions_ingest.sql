SELECT transaction_id, date_trunc('month', paid_at)::DATE AS paid_month, company_id, paid_at, amount
FROM ${distinct_transactions}
