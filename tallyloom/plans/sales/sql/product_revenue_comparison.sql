SELECT product_id, product_name, list_price, nullif(count(item_no), 0) AS line_count,
       CASE WHEN count(item_no) > 0 THEN coalesce(sum(amount), 0) END::DECIMAL(28, 2) AS basket_revenue,
       (sum(list_price) FILTER (item_no IS NOT NULL))::DECIMAL(28, 2) AS list_revenue
FROM ${list_prices} FULL JOIN ${basket_lines} USING (product_id)
GROUP BY ALL
