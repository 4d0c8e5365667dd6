-- Every payment once per product in its basket.
SELECT * EXCLUDE (piece), trim(piece, ' ')::BIGINT AS product_id
FROM (
    SELECT *, unnest(string_split(product_ids, ',')) AS piece,
           generate_subscripts(string_split(product_ids, ','), 1)::INT AS item_no
    FROM ${distinct_transactions}
)
WHERE regexp_full_match(piece, ' *\d{1,18} *')
