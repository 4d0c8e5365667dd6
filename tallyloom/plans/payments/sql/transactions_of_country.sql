SELECT DISTINCT transaction_id
FROM card_transactions JOIN companies USING (company_id)
WHERE lower(country) = 'germany'
