SELECT company_name, round(avg(amount)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS mean_amount
FROM ${distinct_transactions} JOIN companies USING (company_id)
WHERE amount IS NOT NULL
GROUP BY company_name
ORDER BY mean_amount DESC, company_name NULLS LAST
LIMIT 1
