WITH exact AS (
    SELECT job_group, salary, (salary::DECIMAL(38, 2) * 100)::HUGEINT * (total_rate::DECIMAL(38, 6) * 1000000)::HUGEINT
           AS millionths
    FROM ${survey_clean} JOIN ${salary_increment} USING (row_id)
), rounded AS (
    SELECT *, sign(millionths) * ((abs(millionths) + 499999 + abs(millionths) // 1000000 % 2) // 1000000) AS cents
    FROM exact
)
SELECT job_group, count(*) AS employees, count(*) - count(cents) AS pending,
       coalesce(sum(salary), 0)::DECIMAL(38, 2) AS payroll_before,
       (coalesce(sum(cents), 0)::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2) AS raise_cost,
       payroll_before + raise_cost AS payroll_after
FROM rounded
GROUP BY job_group
