SELECT * FROM staff_survey
ORDER BY row_id
LIMIT 3
