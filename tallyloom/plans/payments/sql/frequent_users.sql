SELECT user_id, first_name, surname, count(*) AS transactions
FROM cardholders JOIN ${distinct_transactions} USING (user_id)
GROUP BY ALL
HAVING count(*) > 80
