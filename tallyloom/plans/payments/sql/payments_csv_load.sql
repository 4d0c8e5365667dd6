WITH checked AS (
    SELECT file_name, line_no, f, coalesce(
        len(f) = 19 AND f[1] IS NOT NULL
        AND (f[4] IS NULL OR (strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4]
                              AND length(f[4]) = 19 AND f[4] >= '0001'))
        AND coalesce(f[6], '0') IN ('0', '1') AND coalesce(f[17], '0') IN ('0', '1')
        AND (f[8] IS NULL OR (regexp_full_match(f[8], '[+-]?\d+') AND try_cast(f[8] AS BIGINT) IS NOT NULL))
        AND list_bool_and(list_transform([f[5], f[11], f[12], f[13]], lambda x: x IS NULL OR (
            regexp_full_match(x, '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') AND try_cast(x AS DECIMAL(18, 2)) IS NOT NULL)))
        AND list_bool_and(list_transform([f[9], f[10], f[19]], lambda x: x IS NULL OR
            regexp_full_match(x, '[+-]?(\d+(\.\d*)?|\.\d+)'))),
        false) AS well_formed
    FROM ${quoted_fields}
    WHERE feed = 'payments' AND line_no <> 1
), classified AS (
    SELECT file_name, line_no,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN row_number() OVER (PARTITION BY well_formed, f[1] ORDER BY file_name, line_no) > 1 THEN 'duplicate'
                ELSE 'loaded' END AS status,
           CASE WHEN status = 'loaded' THEN f END AS v
    FROM checked
)
SELECT file_name, line_no, status, v[1] AS transaction_id, v[2] AS card_id, v[3] AS company_id,
       v[4]::TIMESTAMP AS paid_at, v[5]::DECIMAL(18, 2) AS amount, v[6] = '1' AS declined, v[7] AS product_ids,
       v[8]::BIGINT AS user_id, v[9]::DOUBLE AS lat, v[10]::DOUBLE AS longitude,
       v[11]::DECIMAL(18, 2) AS discount_amount, v[12]::DECIMAL(18, 2) AS tax_amount,
       v[13]::DECIMAL(18, 2) AS shipping_amount, v[14] AS channel, v[15] AS campaign_id, v[16] AS device_type,
       v[17] = '1' AS is_international, v[18] AS decline_reason, v[19]::DOUBLE AS distance_km
FROM classified
