WITH parents AS (
    SELECT 'companies' AS table_name, company_id AS parent_id, company_name AS detail FROM companies
    UNION ALL SELECT 'cardholders', user_id::VARCHAR, surname FROM cardholders
    UNION ALL SELECT 'credit_cards', card_id, iban FROM credit_cards
), used AS (
    SELECT 'companies' AS table_name, company_id AS parent_id FROM card_transactions
    UNION SELECT 'cardholders', user_id::VARCHAR FROM card_transactions
    UNION SELECT 'credit_cards', card_id FROM card_transactions
)
SELECT table_name, parent_id, false AS is_stub, detail FROM parents
UNION ALL
SELECT table_name, parent_id, true, NULL
FROM used ANTI JOIN parents USING (table_name, parent_id)
WHERE parent_id IS NOT NULL
