SELECT product_id, date_trunc('month', paid_at)::DATE AS paid_month, sum(list_price)::DECIMAL(28, 2) AS list_revenue
FROM ${basket_lines} JOIN ${list_prices} USING (product_id) SEMI JOIN ${product_revenue_top} USING (product_id)
WHERE paid_at IS NOT NULL
GROUP BY ALL
