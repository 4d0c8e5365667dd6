WITH measures AS (
    SELECT row_id, gender, job_group, climate,
           unnest(['salary', 'children', 'has_car', 'annual_km', 'fuel_use', 'transport_score', 'city_temperature',
                   'cost_index', 'climate']) AS measure,
           unnest([salary::DOUBLE, children, has_car::INT, annual_km, fuel_use, transport_score, city_temperature,
                   cost_index, NULL]) AS value_num
    FROM ${enriched_employees}
)
SELECT row_id, measure,
       CASE WHEN measure IN ('salary', 'children') THEN 'salary_family'
            WHEN measure IN ('city_temperature', 'cost_index', 'climate') THEN 'context' ELSE 'mobility' END AS family,
       gender, job_group, value_num, CASE WHEN measure = 'climate' THEN climate END AS value_str
FROM measures
