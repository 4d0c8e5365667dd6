WITH rated AS ${rated_employees}
SELECT rate_name, input_column, input_value, count(*) AS employees
FROM (
    SELECT 'group_rate', 'job_group', job_group FROM rated WHERE group_rate IS NULL
    UNION ALL SELECT 'children_rate', 'children', children::VARCHAR FROM rated WHERE children_rate IS NULL
    UNION ALL SELECT 'age_rate', 'birth_day', birth_day::VARCHAR FROM rated WHERE age_rate IS NULL
    UNION ALL SELECT 'age_rate', 'birth_month', birth_month::VARCHAR FROM rated WHERE age_rate IS NULL
    UNION ALL SELECT 'age_rate', 'birth_year', birth_year::VARCHAR FROM rated WHERE age_rate IS NULL
    UNION ALL SELECT 'cost_rate', 'city', reported_city FROM rated WHERE cost_rate IS NULL
) AS gaps(rate_name, input_column, input_value)
GROUP BY ALL
