WITH boxed AS (
    SELECT *, quantile_cont(amount::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY paid_hour, declined)
                  ::DECIMAL(30, 4)[] AS q,
           amount BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM ${amounts_by_hour}
)
SELECT paid_hour, declined, count(*) AS transactions, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS q2, q[3]::DOUBLE AS q3,
       min(amount) FILTER (inside) AS whisker_low, max(amount) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
