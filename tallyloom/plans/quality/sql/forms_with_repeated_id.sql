SELECT * FROM staff_survey
QUALIFY count(national_id) OVER (PARTITION BY national_id) > 1
ORDER BY national_id, row_id
