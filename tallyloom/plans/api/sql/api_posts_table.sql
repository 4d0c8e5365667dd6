SELECT id AS post_id, try_cast(item->>'userId' AS BIGINT) AS user_id, item->>'title' AS title, item->>'body' AS body,
       call_id
FROM ${last_listed_records}
WHERE endpoint = 'posts'
