SELECT transaction_id,
       CASE WHEN company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
            WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cardholders) THEN 'unknown_user'
            WHEN card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM credit_cards) THEN 'unknown_card'
            ELSE 'loaded' END AS status,
       copies, amount
FROM (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
