WITH delivered AS (FROM ${dimension_csv_load}),
sellers AS (
    SELECT company_id, company_name FROM companies
    UNION ALL SELECT company_id, company_name FROM delivered ANTI JOIN companies USING (company_id)
), users AS (
    SELECT user_id, surname FROM cardholders
    UNION ALL SELECT user_id, surname FROM ${regional_users_load} ANTI JOIN cardholders USING (user_id)
), cards AS (
    SELECT card_id, iban FROM credit_cards
    UNION ALL SELECT card_id, iban FROM delivered ANTI JOIN credit_cards USING (card_id)
), facts AS (
    SELECT payment.*, if(status = 'loaded', 'stored', 'quarantine') AS origin
    FROM ${distinct_transactions} AS payment JOIN ${payments_star_load} USING (transaction_id)
    UNION ALL BY NAME SELECT * EXCLUDE (status), 'delivery' AS origin FROM ${payments_csv_load} WHERE status = 'loaded'
), checked AS (
    SELECT transaction_id, origin, amount, company_name, surname, iban,
           CASE WHEN origin = 'stored' THEN 'kept'
                WHEN facts.company_id IS DISTINCT FROM sellers.company_id THEN 'unknown_company'
                WHEN facts.user_id IS DISTINCT FROM users.user_id THEN 'unknown_user'
                WHEN facts.card_id IS DISTINCT FROM cards.card_id THEN 'unknown_card' ELSE 'inserted' END AS verdict
    FROM facts LEFT JOIN sellers USING (company_id) LEFT JOIN users USING (user_id) LEFT JOIN cards USING (card_id)
)
SELECT transaction_id, origin,
       CASE WHEN origin = 'delivery' AND transaction_id IN (
           SELECT transaction_id FROM checked WHERE origin <> 'delivery' AND verdict IN ('kept', 'inserted')
       ) THEN 'duplicate' ELSE verdict END AS status,
       amount, company_name, surname, iban
FROM checked
