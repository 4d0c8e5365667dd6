SELECT transaction_id, item_no, product_id FROM ${basket_lines}
