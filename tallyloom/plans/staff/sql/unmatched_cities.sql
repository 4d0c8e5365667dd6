SELECT reported_city AS city, count(*) AS rows_before, count(*) - count(c.city) AS rows_after
FROM ${enriched_employees} AS e LEFT JOIN city_context AS c ON c.city = e.city
WHERE NOT EXISTS (SELECT 1 FROM city_context WHERE city_context.city = reported_city)
GROUP BY reported_city
