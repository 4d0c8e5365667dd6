SELECT row_id, job_title, job_group, salary, q2 AS job_median
FROM ${reported_answers} LEFT JOIN ${salary_describe_by_job} USING (job_title, job_group)
