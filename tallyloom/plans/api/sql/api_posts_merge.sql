-- Replays the calls of each post one after the other.
WITH RECURSIVE listed AS MATERIALIZED ${api_posts_table},
changes AS MATERIALIZED (
    SELECT CASE WHEN http_method <> 'POST' THEN try_cast(regexp_extract(call_target, '^\d+$') AS BIGINT)
                WHEN json_type(response, '$.id') IN ('BIGINT', 'UBIGINT') THEN (response->>'id')::BIGINT END AS post_id,
           call_id, http_method, try_cast(request->>'userId' AS BIGINT) AS new_user_id,
           request->>'title' AS new_title, request->>'body' AS new_body,
           row_number() OVER (PARTITION BY post_id ORDER BY call_id) AS turn
    FROM ${parsed_calls}
    WHERE endpoint = 'posts' AND status_code BETWEEN 200 AND 299 AND post_id IS NOT NULL
      AND (http_method = 'DELETE' OR (http_method IN ('POST', 'PATCH') AND json_type(request) = 'OBJECT'))
), replay(post_id, turn, is_present, user_id, title, body, last_call_id) AS (
    SELECT post_id, 0::BIGINT, call_id IS NOT NULL, user_id, title, body, NULL::BIGINT
    FROM listed FULL JOIN (SELECT DISTINCT post_id FROM changes) USING (post_id)
    UNION ALL
    SELECT c.post_id, c.turn, http_method = 'POST' OR (http_method = 'PATCH' AND is_present),
           if(http_method = 'POST', new_user_id, coalesce(new_user_id, user_id)),
           if(http_method = 'POST', new_title, coalesce(new_title, title)),
           if(http_method = 'POST', new_body, coalesce(new_body, body)), call_id
    FROM replay JOIN changes AS c ON c.post_id = replay.post_id AND c.turn = replay.turn + 1
)
SELECT post_id, user_id, title, body, last_call_id
FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY post_id) AND is_present
