WITH jobs AS (
    SELECT row_id, job_title, job_group FROM ${reported_answers} WHERE job_title IS NOT NULL AND job_group IS NOT NULL
), cells AS (
    SELECT job_title, unnest((SELECT list(DISTINCT job_group) FROM jobs)) AS job_group
    FROM (SELECT DISTINCT job_title FROM jobs)
)
SELECT job_title, job_group, count(row_id) AS employees
FROM cells LEFT JOIN jobs USING (job_title, job_group)
GROUP BY ALL
