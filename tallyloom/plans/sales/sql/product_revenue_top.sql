SELECT product_id, product_name, count(*) AS line_count, sum(list_price)::DECIMAL(28, 2) AS list_revenue,
       row_number() OVER (ORDER BY list_revenue DESC, product_id) AS place
FROM ${basket_lines} JOIN ${list_prices} USING (product_id)
WHERE list_price IS NOT NULL
GROUP BY product_id, product_name
QUALIFY place <= 15
