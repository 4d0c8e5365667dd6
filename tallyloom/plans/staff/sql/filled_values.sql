WITH fills AS (
    SELECT row_id, if(r.annual_km IS NULL, c.annual_km, NULL) AS annual_km,
           if(r.city_temperature IS NULL, c.city_temperature, NULL) AS city_temperature,
           if(r.salary IS NULL, c.salary::DOUBLE, NULL) AS salary,
           if(r.children IS NULL, c.children::DOUBLE, NULL) AS children
    FROM ${reported_answers} AS r JOIN ${survey_clean} AS c USING (row_id)
)
SELECT row_id, column_name,
       CASE column_name WHEN 'salary' THEN 'median' WHEN 'children' THEN 'constant' ELSE 'mean' END AS statistic,
       filled_value
FROM (UNPIVOT fills ON annual_km, city_temperature, salary, children INTO NAME column_name VALUE filled_value)
