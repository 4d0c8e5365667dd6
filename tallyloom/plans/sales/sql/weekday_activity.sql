SELECT isodow(paid_at)::INT AS day_no, dayname(paid_at) AS day_name, count(*) AS transactions
FROM ${distinct_transactions}
WHERE paid_at IS NOT NULL
GROUP BY ALL
ORDER BY day_no
