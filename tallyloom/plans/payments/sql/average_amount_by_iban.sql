SELECT company_id, iban, company_name, round(avg(amount)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS mean_amount
FROM ${distinct_transactions} JOIN companies USING (company_id) JOIN credit_cards USING (card_id)
WHERE lower(company_name) = 'quorvane market ltd'
GROUP BY ALL
ORDER BY mean_amount DESC NULLS LAST, company_id, iban NULLS FIRST
