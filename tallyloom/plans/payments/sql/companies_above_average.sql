SELECT DISTINCT company_id, company_name
FROM companies JOIN card_transactions USING (company_id)
WHERE amount > (SELECT avg(amount) FROM ${distinct_transactions})
