-- Each salary as written, without its currency, and as read.
WITH steps AS (
    SELECT row_id, monthly_salary,
           regexp_replace(replace(replace(replace(monthly_salary, 'â‚¬', ''), '€', ''), 'euros', ''),
                          '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
           CASE bare WHEN 'mil vuit-cents' THEN '1800' WHEN 'dos mil' THEN '2000' WHEN 'tres mil' THEN '3000' END
               AS spelled,
           coalesce(spelled, regexp_replace(bare, '[.,]', '', 'g')) AS digits
    FROM staff_survey
)
SELECT *, CASE WHEN regexp_full_match(digits, '[+-]?\d{1,15}') THEN digits::DECIMAL(18, 2) END AS salary,
       CASE WHEN coalesce(monthly_salary, 'n/d') = 'n/d' THEN 'missing' WHEN spelled IS NOT NULL THEN 'words'
            WHEN salary IS NOT NULL THEN 'digits' ELSE 'unreadable' END AS status
FROM steps
