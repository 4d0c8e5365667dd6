SELECT form_id AS row_id, (count(*) - count(cell))::INT AS null_count, 100 * null_count / 20 AS null_pct,
       form_id IN (SELECT row_id FROM ${forms_with_repeated_id}) AS id_repeats
FROM ${form_cells}
GROUP BY form_id
