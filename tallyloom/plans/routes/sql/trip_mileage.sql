WITH walks AS MATERIALIZED ${walk_prefixes},
trips AS (
    SELECT file_name, line_no,
           CASE WHEN len(string_split(line_text, ';')) = 4 THEN string_split(line_text, ';') END AS f
    FROM inbox_lines
    WHERE feed = 'trips'
)
SELECT trips.file_name, line_no, f[1] AS employee,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN NOT EXISTS (SELECT 1 FROM walks AS w WHERE w.file_name = f[2] AND w.origin = f[3])
              OR NOT EXISTS (SELECT 1 FROM walks AS w WHERE w.file_name = f[2] AND w.origin = f[4]) THEN 'unknown_town'
            WHEN visited IS NULL THEN 'unreachable' ELSE 'ok' END AS status,
       array_to_string(visited, ';') AS route, km_so_far AS km
FROM trips LEFT JOIN walks ON walks.file_name = f[2] AND origin = f[3] AND visited[-1] = f[4]
