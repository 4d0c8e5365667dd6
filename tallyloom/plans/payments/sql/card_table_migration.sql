WITH fixes AS (
    SELECT f[1] AS card_id, f[2] AS fixed_iban
    FROM (SELECT *, string_split(line_text, ';') AS f FROM inbox_lines WHERE feed = 'iban_fixes')
    WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
), cards AS (
    SELECT *, CASE WHEN regexp_full_match(expiring_date, ' *\d\d/\d\d/\d\d *')
                   THEN string_split(trim(expiring_date, ' '), '/')::INT[] END AS d
    FROM credit_cards
)
SELECT card_id, user_id, coalesce(fixed_iban, iban) AS iban, pin, cvv, track1, track2, expiring_date, card_type,
       card_renewal_flag, try(make_date(d[3] + CASE WHEN d[3] >= 70 THEN 1900 ELSE 2000 END, d[1], d[2])) AS new_date
FROM cards LEFT JOIN fixes USING (card_id)
