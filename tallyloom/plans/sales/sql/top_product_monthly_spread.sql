WITH boxed AS (
    SELECT *, quantile_cont(list_revenue::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_id)
                  ::DECIMAL(30, 4)[] AS q,
           list_revenue BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM ${top_product_monthly_revenue}
)
SELECT product_id, count(*) AS month_count, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS q2, q[3]::DOUBLE AS q3,
       min(list_revenue) FILTER (inside) AS whisker_low, max(list_revenue) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
