SELECT gender, avg(salary) AS mean_salary, median(salary::DOUBLE) AS median_salary, min(salary) AS min_salary,
       max(salary) AS max_salary
FROM ${survey_clean}
WHERE gender IS NOT NULL
GROUP BY gender
ORDER BY mean_salary DESC NULLS LAST, gender
