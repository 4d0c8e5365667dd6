SELECT city, count(salary) AS salary_count, avg(salary) AS mean_salary, stddev_samp(salary) AS std_salary,
       min(salary) AS min_salary, quantile_cont(salary::DOUBLE, 0.25) AS q1, quantile_cont(salary::DOUBLE, 0.5) AS q2,
       quantile_cont(salary::DOUBLE, 0.75) AS q3, max(salary) AS max_salary
FROM ${reported_answers}
WHERE city IS NOT NULL
GROUP BY city
