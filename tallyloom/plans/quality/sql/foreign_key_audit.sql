WITH payments AS ${distinct_transactions}
SELECT child_column, key_value, count(*) AS child_rows
FROM (
    SELECT 'card_transactions.company_id', company_id FROM payments ANTI JOIN companies USING (company_id)
    UNION ALL SELECT 'card_transactions.user_id', user_id::VARCHAR FROM payments ANTI JOIN cardholders USING (user_id)
    UNION ALL SELECT 'card_transactions.card_id', card_id FROM payments ANTI JOIN credit_cards USING (card_id)
    UNION ALL SELECT 'credit_cards.user_id', user_id::VARCHAR FROM credit_cards ANTI JOIN cardholders USING (user_id)
) AS orphans(child_column, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
