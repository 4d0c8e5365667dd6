SELECT * REPLACE (
    coalesce(children, 0) AS children,
    coalesce(salary, CASE WHEN job_title IS NOT NULL AND job_group IS NOT NULL
        THEN round_even(median(salary) OVER same_job, 0) END)::DECIMAL(18, 2) AS salary,
    coalesce(annual_km, CASE WHEN city IS NOT NULL AND fuel_use IS NOT NULL
        THEN round_even((avg(annual_km) OVER same_city)::DECIMAL(36, 9), 2)::DOUBLE END) AS annual_km,
    coalesce(city_temperature, CASE WHEN city IS NOT NULL THEN avg(city_temperature) OVER same_city END)
        AS city_temperature
)
FROM ${reported_answers}
WINDOW same_job AS (PARTITION BY job_title, job_group), same_city AS (PARTITION BY city)
