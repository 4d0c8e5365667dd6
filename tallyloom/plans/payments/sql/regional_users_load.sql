SELECT f[1]::BIGINT AS user_id, f[2] AS first_name, f[3] AS surname, f[4] AS phone, f[5] AS email,
       f[6] AS birth_date, f[7] AS country, f[8] AS city, f[9] AS postal_code, f[10] AS address,
       f[11] AS signup_date, f[12] AS user_segment, f[13] AS income_band,
       CASE feed WHEN 'users_american' THEN 'American' ELSE 'European' END AS user_region
FROM ${quoted_fields}
WHERE feed LIKE 'users%' AND line_no <> 1 AND len(f) = 13 AND regexp_full_match(f[1], '\d{1,18}')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feed, file_name, line_no) = 1
