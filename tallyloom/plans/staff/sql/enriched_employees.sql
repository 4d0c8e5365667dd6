WITH employees AS (
    SELECT * EXCLUDE (city), city AS reported_city,
           CASE city WHEN 'Brünvald' THEN 'Brunvald' WHEN 'Solència' THEN 'Solencia' WHEN 'Peñarel' THEN 'Penarel'
                ELSE city END AS city,
           CASE WHEN birth_year BETWEEN 1678 AND 2261 THEN try(make_date(birth_year, birth_month, birth_day)) END
               AS birth_date
    FROM ${survey_clean}
)
SELECT employees.*, country AS city_country, if(isnan(cost_index), NULL, cost_index) AS cost_index,
       if(isnan(transport_score), NULL, transport_score) AS transport_score, climate,
       floor((DATE '2026-01-01' - birth_date) / 365)::INT AS age
FROM employees LEFT JOIN city_context USING (city)
