WITH users AS (
    SELECT user_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM ${distinct_transactions}
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, revenue, row_number() OVER ranked AS place,
       (sum(revenue) OVER ranked)::DECIMAL(28, 2) AS cumulative_revenue,
       round_even((100 * cumulative_revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(30, 11), 2)::DECIMAL(18, 2)
           AS cumulative_pct
FROM users
WINDOW ranked AS (ORDER BY revenue DESC, user_id)
