WITH employees AS ${enriched_employees},
rates AS (
    SELECT * FROM ${salary_policy_rates} WHERE policy_year = (SELECT max(policy_year) FROM salary_policies)
), costs AS (
    SELECT list(cost_index ORDER BY cost_index) AS sorted, count(*) - 1 AS last
    FROM employees
    WHERE cost_index IS NOT NULL
), banded AS (
    SELECT *,
           CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
                WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 149 THEN '60+' END AS age_band,
           CASE WHEN cost_index <= (SELECT sorted[last // 3 + 1] FROM costs) THEN 'low'
                WHEN cost_index <= (SELECT sorted[2 * last // 3 + 1] FROM costs) THEN 'medium'
                WHEN cost_index IS NOT NULL THEN 'high' END AS cost_level
    FROM employees
)
SELECT *,
       (SELECT rate FROM rates WHERE section = 'base_increment_by_group' AND rate_key = job_group) AS group_rate,
       (SELECT rate FROM rates WHERE section = 'children_adjustment'
            AND rate_key = if(children > 0, 'has_children', 'no_children')) AS children_rate,
       (SELECT rate FROM rates WHERE section = 'age_adjustment' AND rate_key = age_band) AS age_rate,
       (SELECT rate FROM rates WHERE section = 'cost_of_living_adjustment' AND rate_key = cost_level) AS cost_rate
FROM banded
