SELECT ['cell', 'gender_margin', 'country_margin', 'grand'][grouping(e.gender, e.origin_country) + 1] AS cell_kind,
       coalesce(e.gender, 'Mitjana') AS gender, coalesce(e.origin_country, 'Mitjana') AS origin_country,
       count(*) AS employees, avg(salary) AS mean_salary
FROM ${survey_clean} AS e
WHERE e.gender IS NOT NULL AND e.origin_country IS NOT NULL AND salary IS NOT NULL
GROUP BY CUBE (e.gender, e.origin_country)
HAVING count(*) > 0
