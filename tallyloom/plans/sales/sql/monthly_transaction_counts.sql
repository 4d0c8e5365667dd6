SELECT date_trunc('month', paid_at)::DATE AS paid_month, count(*) AS transactions
FROM ${distinct_transactions}
WHERE paid_at IS NOT NULL
GROUP BY ALL
ORDER BY paid_month
