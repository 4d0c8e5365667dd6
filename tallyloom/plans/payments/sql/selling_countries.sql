SELECT country, count(country) OVER () AS country_count
FROM (SELECT DISTINCT country FROM companies JOIN card_transactions USING (company_id))
ORDER BY country NULLS FIRST
