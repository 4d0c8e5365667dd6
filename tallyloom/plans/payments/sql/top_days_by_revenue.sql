SELECT paid_at::DATE AS paid_on, sum(amount)::DECIMAL(28, 2) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, paid_on) AS place
FROM ${distinct_transactions}
WHERE paid_at IS NOT NULL AND amount IS NOT NULL
GROUP BY paid_on
QUALIFY place <= 5
