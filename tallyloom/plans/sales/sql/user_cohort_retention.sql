WITH dated AS (
    SELECT *, date_trunc('month', min(paid_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ${distinct_transactions}
    WHERE user_id IS NOT NULL AND paid_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, paid_at::DATE)::INT AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
