SELECT count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, avg(amount) AS mean_amount
FROM ${distinct_transactions}
