SELECT id AS todo_id, item->>'title' AS title, try_cast(item->>'completed' AS BOOLEAN) AS completed, call_id
FROM ${last_listed_records}
WHERE endpoint = 'todos'
