SELECT * FROM (
    SELECT 'card_transactions' AS table_name, transaction_id AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM card_transactions AS t GROUP BY ALL
    UNION ALL
    SELECT 'api_calls', call_id::VARCHAR, count(*), count(DISTINCT t) FROM api_calls AS t GROUP BY ALL
    UNION ALL
    SELECT 'staff_survey', national_id, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_id) FROM staff_survey) AS t GROUP BY ALL
    UNION ALL
    SELECT 'client_profiles', client_id::VARCHAR, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (entry_id) FROM client_profiles) AS t GROUP BY ALL
)
WHERE key_value IS NULL OR row_count > 1
