SELECT user_id, nullif(first_name, '') AS first_name, nullif(surname, '') AS surname, nullif(city, '') AS city,
       nullif(address, '') AS address
FROM cardholders
WHERE NOT regexp_matches(concat(first_name, surname, city, address), '[^\x{00}-\x{FF}]')
