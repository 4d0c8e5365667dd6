SELECT http_method, endpoint, status_code, status_code IS NOT DISTINCT FROM 200 AS is_ok, count(*) AS calls,
       count(*) - count(*) FILTER (json_type(response) IN ('OBJECT', 'ARRAY')) AS unreadable,
       coalesce(sum(json_array_length(response)), 0)::BIGINT AS records
FROM ${parsed_calls}
GROUP BY ALL
