SELECT table_name, coalesce(sum(row_count - 1), 0)::BIGINT AS surplus_by_key,
       coalesce(sum(row_count - distinct_rows), 0)::BIGINT AS surplus_by_row
FROM (SELECT unnest(['card_transactions', 'api_calls', 'staff_survey', 'client_profiles']) AS table_name)
LEFT JOIN ${primary_key_audit} USING (table_name)
GROUP BY table_name
