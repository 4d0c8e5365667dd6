SELECT call_target AS dataset_id,
       coalesce(json_array_length(response, '$.result.resources'), 0)::INT AS resource_count,
       response->>'$.result.resources[0].id' AS resource_id,
       response->>'$.result.resources[0].name' AS resource_name,
       response->>'$.result.resources[0].format' AS resource_format,
       coalesce(resource_id IS NOT NULL AND lower(resource_format) IN ('csv', 'json'), false) AS usable
FROM ${parsed_calls}
WHERE answered AND endpoint = 'package_show' AND call_target IS NOT NULL AND json_type(response) = 'OBJECT'
QUALIFY call_id = max(call_id) OVER (PARTITION BY call_target)
