SELECT product_id, product_name,
       CASE WHEN regexp_full_match(bare, '\d{1,16}(\.\d{1,2})?') THEN bare::DECIMAL(18, 2) END AS list_price
FROM (SELECT *, trim(replace(price, '$', ''), ' ') AS bare FROM products)
