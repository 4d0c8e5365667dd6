WITH months AS (
    SELECT year(paid_at)::INT AS paid_year, month(paid_at)::INT AS month_no,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM ${distinct_transactions}
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (revenue - min(revenue) OVER same) / nullif(max(revenue) OVER same - min(revenue) OVER same, 0) AS intensity
FROM months
WINDOW same AS (PARTITION BY month_no)
