WITH cells AS (
    SELECT column_name, form_id, cell,
           CASE WHEN column_type IN ('VARCHAR', 'BOOLEAN') THEN cell END AS label,
           CASE WHEN column_type NOT IN ('VARCHAR', 'BOOLEAN') THEN cell::DOUBLE END AS number,
           count(label) OVER (PARTITION BY column_name, label) AS frequency
    FROM (DESCRIBE staff_survey) LEFT JOIN ${form_cells} USING (column_name)
)
SELECT column_name, count(form_id) AS row_count, count(form_id) - count(cell) AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_pct,
       count(DISTINCT label) + count(DISTINCT number) AS distinct_count,
       first(label ORDER BY frequency DESC, label) AS top_value, nullif(max(frequency), 0) AS top_count,
       avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3,
       max(number) AS max_value
FROM cells
GROUP BY column_name
