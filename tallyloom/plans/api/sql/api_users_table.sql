SELECT id AS user_id, item->>'name' AS name, item->>'$.address.city' AS city, call_id
FROM ${last_listed_records}
WHERE endpoint = 'users'
