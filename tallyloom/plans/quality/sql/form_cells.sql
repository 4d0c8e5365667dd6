-- One row per employee form and column, with the value as text.
SELECT form_id, column_name, cell
FROM (SELECT row_id AS form_id, COLUMNS(*)::VARCHAR FROM ${forms_without_nan})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (form_id))))
