SELECT user_id, count(paid_at) AS purchases, max(paid_at) AS last_paid_at,
       (DATE '2025-01-01' - max(paid_at)::DATE)::INT AS days_since
FROM (
    SELECT user_id, paid_at FROM ${distinct_transactions} WHERE user_id IS NOT NULL AND paid_at < DATE '2025-01-01'
    UNION ALL SELECT user_id, NULL FROM cardholders
)
GROUP BY user_id
