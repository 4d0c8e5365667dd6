SELECT paid_at::DATE AS paid_on, count(*) AS transactions, count(*) FILTER (declined) AS declines,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM ${distinct_transactions}
WHERE paid_at IS NOT NULL
GROUP BY ALL
