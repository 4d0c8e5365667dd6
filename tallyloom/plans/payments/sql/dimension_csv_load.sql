WITH checked AS (
    SELECT *, coalesce(f[1] IS NOT NULL AND CASE feed WHEN 'companies' THEN len(f) = 9
        ELSE len(f) = 11 AND regexp_full_match(coalesce(f[2], '0'), '\d{1,18}') END, false) AS well_formed
    FROM ${quoted_fields}
    WHERE feed IN ('companies', 'credit_cards') AND line_no <> 1
), classified AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN row_number() OVER (PARTITION BY feed, well_formed, f[1] ORDER BY file_name, line_no) = 1
                   THEN 'loaded' ELSE 'duplicate' END AS status,
           CASE WHEN status = 'loaded' AND feed = 'companies' THEN f END AS c,
           CASE WHEN status = 'loaded' AND feed = 'credit_cards' THEN f END AS k
    FROM checked
)
SELECT file_name, line_no, feed, status, c[1] AS company_id, c[2] AS company_name, c[3] AS phone, c[4] AS email,
       c[5] AS country, c[6] AS website, c[7] AS merchant_category, c[8] AS merchant_price,
       c[9] AS merchant_price_position, k[1] AS card_id, k[2]::BIGINT AS user_id, k[3] AS iban, k[4] AS pan,
       k[5] AS pin, k[6] AS cvv, k[7] AS track1, k[8] AS track2, k[9] AS expiring_date, k[10] AS card_type,
       k[11] AS card_renewal_flag
FROM classified
