-- The elements of the record array of every successful GET.
WITH arrays AS (
    SELECT call_id, endpoint, call_target, response,
           CASE WHEN endpoint IN ('posts', 'users', 'todos') THEN response->'$[*]'
                WHEN endpoint = 'artist' THEN response->'$.artists[*]'
                WHEN endpoint = 'package_search' THEN response->'$.result.results[*]'
                WHEN endpoint = 'datastore_search' THEN response->'$.result.records[*]' END AS elements
    FROM ${parsed_calls}
    WHERE answered
)
SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS item_no, unnest(elements) AS item FROM arrays
