SELECT transaction_id, company_name, phone, country, paid_at::DATE AS paid_on, amount
FROM ${distinct_transactions} JOIN companies USING (company_id)
WHERE amount > 350 AND amount < 400 AND paid_on IN ('2015-04-19', '2018-07-20', '2024-03-13')
ORDER BY amount DESC, transaction_id
