WITH lines AS (
    SELECT file_name, line_no, string_split(line_text, ';') AS f FROM inbox_lines WHERE feed = 'distances'
), labels AS (
    SELECT file_name, unnest(f[2:]) AS dst, generate_subscripts(f[2:], 1)::INT AS dst_order FROM lines WHERE line_no = 1
)
SELECT file_name, f[1] AS src, dst, f[dst_order + 1]::BIGINT AS km, dst_order
FROM lines JOIN labels USING (file_name)
WHERE line_no <> 1 AND regexp_full_match(f[dst_order + 1], '\d{1,6}') AND src <> dst
  AND NOT list_has_any([src, dst], ['', 'Illa Brumera', 'Illa Corvena'])
QUALIFY row_number() OVER (PARTITION BY file_name, src, dst ORDER BY line_no, dst_order) = 1
