SELECT company_id, company_name, phone, country, avg(amount) AS mean_amount
FROM companies JOIN ${distinct_transactions} USING (company_id)
GROUP BY ALL
