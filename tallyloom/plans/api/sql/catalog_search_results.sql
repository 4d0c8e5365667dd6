SELECT call_id, call_target AS search_word, try_cast((response->'$.result.count')::VARCHAR AS BIGINT) AS total_hits,
       item_no, CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item->>'title' END AS title
FROM ${response_records}
WHERE endpoint = 'package_search'
