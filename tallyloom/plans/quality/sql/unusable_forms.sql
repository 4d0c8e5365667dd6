SELECT row_id,
       CASE WHEN national_id IS NULL THEN 'no_national_id' WHEN first_name IS NULL THEN 'no_first_name'
            WHEN surnames IS NULL THEN 'no_surnames' WHEN birth_year IS NULL THEN 'no_birth_year'
            WHEN first_name = '???' THEN 'junk' END AS reason
FROM staff_survey
WHERE reason IS NOT NULL
