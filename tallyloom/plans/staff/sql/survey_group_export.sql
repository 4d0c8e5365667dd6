SELECT job_group, count(*) AS headcount, avg(salary) AS mean_salary, median(age::DOUBLE) AS median_age,
       count(*) AS exported_rows
FROM ${enriched_employees}
WHERE job_group IS NOT NULL
GROUP BY job_group
