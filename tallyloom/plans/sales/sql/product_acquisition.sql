WITH lines AS (
    SELECT product_id, l.user_id, paid_at, coalesce(amount, 0) AS amount, is_first
    FROM ${basket_lines} AS l LEFT JOIN ${first_purchase_flags} USING (transaction_id)
), deviations AS (
    SELECT product_id, round_even(stddev_samp(revenue)::DECIMAL(36, 8), 2)::DECIMAL(28, 2) AS monthly_std
    FROM (
        SELECT product_id, date_trunc('month', paid_at), sum(amount) AS revenue
        FROM lines
        WHERE paid_at IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY product_id
)
SELECT product_id, sum(amount)::DECIMAL(28, 2) AS basket_revenue, monthly_std, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (is_first) AS new_users,
       round_even((100 * new_users / nullif(buyers, 0))::DECIMAL(30, 11), 2)::DECIMAL(18, 2) AS new_user_pct
FROM lines LEFT JOIN deviations USING (product_id)
GROUP BY product_id, monthly_std
