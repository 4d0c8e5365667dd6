WITH countries AS (
    SELECT country, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM ${distinct_transactions} JOIN companies USING (company_id)
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, revenue, row_number() OVER ranked AS place,
       round_even((100 * sum(revenue) OVER ranked / nullif(sum(revenue) OVER (), 0))::DECIMAL(30, 11), 2)
           ::DECIMAL(18, 2) AS cumulative_pct
FROM countries
WINDOW ranked AS (ORDER BY revenue DESC, country)
ORDER BY place
