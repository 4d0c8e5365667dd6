SELECT file_name, line_no, f[1] AS home_team, split_part(f[2], '-', 1)::BIGINT AS home_goals,
       split_part(f[2], '-', 2)::BIGINT AS away_goals, f[3] AS away_team
FROM (
    SELECT *, string_split(regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g'), chr(9)) AS f
    FROM inbox_lines
    WHERE feed = 'matches'
)
WHERE len(f) >= 3 AND regexp_full_match(f[2], '\d{1,9}-\d{1,9}')
