-- One row per employee, before any gap is filled.
SELECT row_id, first_name, surnames, national_id, origin_country, city, birth_day, birth_month, birth_year, gender,
       salary, job_group, job_title, num_children AS children, has_car, annual_km, fuel_use,
       city_temperature
FROM ${repaired_forms} JOIN ${survey_salary_parse} USING (row_id) ANTI JOIN ${unusable_forms} USING (row_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY national_id, first_name, birth_day, birth_month, birth_year, city)
