WITH versions AS (
    SELECT *, 0 AS version FROM ${distinct_transactions}
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no, status), 1 FROM ${payments_csv_load} WHERE status = 'loaded'
)
SELECT transaction_id,
       any_value(COLUMNS(* EXCLUDE (transaction_id, version)) ORDER BY version DESC),
       CASE WHEN count(*) = 2 THEN 'updated' WHEN max(version) = 1 THEN 'inserted' ELSE 'untouched' END AS outcome
FROM versions
GROUP BY transaction_id
