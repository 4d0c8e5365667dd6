WITH versions AS (
    SELECT row_id, national_id, struct_pack(*COLUMNS(* EXCLUDE (row_id))) AS answers
    FROM ${repaired_forms} ANTI JOIN ${unusable_forms} USING (row_id)
), compared AS (
    SELECT *, first_value(row_id) OVER person AS kept_row_id, first_value(answers) OVER person AS kept_answers
    FROM versions
    WINDOW person AS (
        PARTITION BY national_id, answers.first_name, answers.birth_day, answers.birth_month, answers.birth_year,
                     answers.city
        ORDER BY row_id DESC
    )
)
SELECT row_id,
       CASE WHEN row_id <> kept_row_id THEN if(answers IS NOT DISTINCT FROM kept_answers, 'copy', 'superseded')
            WHEN count(DISTINCT kept_row_id) OVER (PARTITION BY national_id) > 1 THEN 'kept_shared_id'
            ELSE 'kept' END AS resolution,
       kept_row_id
FROM compared
UNION ALL
SELECT row_id, 'rejected', NULL FROM ${unusable_forms}
