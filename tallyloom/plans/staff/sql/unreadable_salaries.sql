SELECT monthly_salary, count(*) AS forms
FROM ${salary_texts}
WHERE status = 'unreadable' AND regexp_matches(bare, '\pL')
GROUP BY ALL
