WITH fields AS (
    SELECT endpoint, member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE nullif(lower(member.type), 'null') END AS kind
    FROM ${response_records}, json_each(item) AS member
    WHERE endpoint <> 'package_search' AND json_type(item) = 'OBJECT'
)
SELECT endpoint, field_name, count(*) AS present, count(kind) AS filled,
       if(count(DISTINCT kind) > 1, 'mixed', any_value(kind)) AS json_type
FROM fields
GROUP BY ALL
