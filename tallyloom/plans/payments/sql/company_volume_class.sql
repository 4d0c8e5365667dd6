SELECT company_id, count(*) AS transactions,
       CASE WHEN transactions < 400 THEN 'Menys de 400' ELSE 'Igual o més de 400' END AS volume_class
FROM ${distinct_transactions} SEMI JOIN companies USING (company_id)
GROUP BY company_id
ORDER BY transactions DESC, company_id
