WITH documents AS (
    SELECT policy_year, CASE WHEN json_valid(policy_json) THEN policy_json::JSON END AS document FROM salary_policies
), sections AS (
    SELECT policy_year, member.key AS section, member.value AS rates, member.type AS kind
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY policy_year, member.key)
)
SELECT policy_year, section, member.key AS rate_key, try_cast(member.value::VARCHAR AS DECIMAL(12, 6)) AS rate
FROM sections, json_each(rates) AS member
WHERE kind = 'OBJECT'
QUALIFY member.id = max(member.id) OVER (PARTITION BY policy_year, section, member.key)
    AND member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
