-- One row per call, with its bodies as JSON where they are valid.
SELECT *, http_method = 'GET' AND status_code = 200 AS answered,
       CASE WHEN json_valid(request_body) THEN request_body::JSON END AS request,
       CASE WHEN json_valid(response_body) THEN response_body::JSON END AS response
FROM (SELECT DISTINCT * FROM api_calls)
