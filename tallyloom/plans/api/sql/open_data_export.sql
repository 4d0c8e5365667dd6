SELECT dataset_id, (item->>'_id')::BIGINT AS record_id, resource_id, nullif(item->>'district', '') AS district,
       nullif(item->>'street', '') AS street, nullif(item->>'occurred_on', '') AS occurred_on,
       try_cast(item->>'injured' AS BIGINT) AS injured
FROM ${catalog_first_resource} JOIN ${response_records} ON call_target = resource_id
WHERE usable AND endpoint = 'datastore_search' AND json_type(item, '$._id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY dataset_id, record_id ORDER BY call_id DESC, item_no DESC) = 1
