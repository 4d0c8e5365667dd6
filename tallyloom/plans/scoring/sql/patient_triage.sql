WITH records AS (
    SELECT file_name, line_no, f[1] AS patient_name, regexp_extract(f[2], '[+-]?\d+')::INT AS age,
           list_transform(string_split(lower(f[3]), ','), lambda piece:
               replace(regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ' ', '_')) AS pieces
    FROM (SELECT *, string_split(line_text, '|') AS f FROM inbox_lines WHERE feed = 'triage')
    WHERE len(f) = 3 AND regexp_full_match(f[2], '[[:space:]]*[+-]?\d{1,9}[[:space:]]*')
)
SELECT file_name, line_no, patient_name, age, array_to_string(pieces, ',') AS symptoms,
       list_sum(list_transform(pieces, lambda piece:
           CASE WHEN piece = 'dificultad_respirar' THEN 5 WHEN piece = 'dolor_pecho' THEN 4
                WHEN piece = 'fiebre_alta' THEN 3 WHEN piece IN ('tos', 'fatiga', 'dolor_cabeza') THEN 1
                ELSE 0 END))::BIGINT AS risk,
       row_number() OVER (PARTITION BY file_name ORDER BY risk DESC, line_no) AS place
FROM records
