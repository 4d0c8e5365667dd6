SELECT column_name, cell AS label, count(*) AS row_count
FROM ${form_cells}
WHERE cell IS NOT NULL AND column_name IN (SELECT column_name FROM (DESCRIBE staff_survey) WHERE column_type = 'VARCHAR')
GROUP BY ALL
ORDER BY column_name, row_count DESC, label
