SELECT endpoint, (item->>'id')::BIGINT AS id, item, call_id
FROM ${response_records}
WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY call_id DESC, item_no DESC) = 1
