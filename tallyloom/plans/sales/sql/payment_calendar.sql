SELECT transaction_id, paid_at, year(paid_at)::INT AS year, month(paid_at)::INT AS month_no,
       date_trunc('month', paid_at)::DATE AS month_start, dayname(paid_at) AS day_name, hour(paid_at)::INT AS hour
FROM ${distinct_transactions}
