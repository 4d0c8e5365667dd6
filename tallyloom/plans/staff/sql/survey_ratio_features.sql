SELECT row_id, salary::DOUBLE / nullif(children::BIGINT + 1, 0) AS dependency_index,
       CASE WHEN abs(city_temperature) >= 1e-9 THEN annual_km / city_temperature END AS mobility_index,
       CASE WHEN abs(cost_index) >= 1e-9 THEN salary::DOUBLE / cost_index END AS salary_cost_ratio,
       concat_ws(',', if(salary IS NULL, 'salary', NULL), if(annual_km IS NULL, 'annual_km', NULL),
                 if(city_temperature IS NULL, 'city_temperature', NULL), if(cost_index IS NULL, 'cost_index', NULL))
           AS missing_inputs
FROM ${enriched_employees}
