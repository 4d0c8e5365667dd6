SELECT call_id, call_target AS search_word, status_code,
       CASE WHEN answered THEN try_cast(response->>'count' AS BIGINT) END AS total_hits,
       CASE WHEN answered THEN response->>'$.artists[0].name' END AS first_artist
FROM ${parsed_calls}
WHERE http_method = 'GET' AND endpoint = 'artist'
