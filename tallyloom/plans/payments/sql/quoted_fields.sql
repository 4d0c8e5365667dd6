-- The lines of the feeds that allow double quotes, split into fields f; f is null if the quoting is broken.
WITH ended AS (
    SELECT *, CASE WHEN feed = 'payments' THEN ';' ELSE ',' END AS mark,
           '("(?:[^"]|"")*"|[^"' || mark || '][^' || mark || ']*|)' || mark AS field
    FROM (FROM inbox_lines UNION ALL BY NAME FROM dimension_lines)
    WHERE feed IN ('payments', 'users_american', 'users_european', 'sheets', 'companies', 'credit_cards')
)
SELECT feed, file_name, line_no,
       CASE WHEN regexp_full_match(line_text || mark, '(?:' || field || ')+') THEN list_transform(
           regexp_extract_all(line_text || mark, field, 1),
           lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
       ) END AS f
FROM ended
