WITH searches AS (
    SELECT call_id, call_target AS search_word,
           coalesce(answered AND json_type(response) = 'OBJECT', false) AS is_answered,
           CASE WHEN json_type(response, '$.result.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(response->>'$.result.count' AS BIGINT) END AS total_hits
    FROM ${parsed_calls}
    WHERE http_method = 'GET' AND endpoint = 'package_search'
)
SELECT search_word, count(*) AS searches, count(*) FILTER (is_answered) AS answered,
       last(total_hits ORDER BY call_id) FILTER (is_answered) AS latest_count,
       (SELECT count(DISTINCT title) FROM ${catalog_search_results} AS found
        WHERE found.search_word IS NOT DISTINCT FROM searches.search_word) AS titles_found
FROM searches
GROUP BY search_word
