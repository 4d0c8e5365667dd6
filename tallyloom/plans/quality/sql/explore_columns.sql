WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS('amount|^user_id$|^lat$|^longitude$|^distance_km$')::VARCHAR::DOUBLE FROM card_transactions
    ) ON COLUMNS(*) INTO NAME column_name VALUE x
), ranges AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi,
           CASE WHEN lo = hi THEN 1 ELSE ceil(log2(count(*)))::INT + 1 END AS k
    FROM numbers
    WHERE isfinite(x)
    GROUP BY column_name
), filled AS (
    SELECT column_name, CASE WHEN lo = hi THEN 1 ELSE least(k, 1 + floor((x - lo) * k / (hi - lo))::INT) END AS slot,
           count(*) AS row_count
    FROM numbers JOIN ranges USING (column_name)
    WHERE isfinite(x)
    GROUP BY ALL
), labels AS (
    UNPIVOT (
        SELECT transaction_id, card_id, company_id, strftime(paid_at, '%Y-%m-%d %H:%M:%S') AS paid_at,
               declined::VARCHAR AS declined, product_ids, channel, campaign_id, device_type,
               is_international::VARCHAR AS is_international, decline_reason
        FROM card_transactions
    ) ON COLUMNS(*) INTO NAME column_name VALUE label
)
SELECT column_name, slot, NULL::VARCHAR AS label, lo + (slot - 1) * (hi - lo) / k AS low,
       lo + slot * (hi - lo) / k AS high, coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(generate_series(1, k))::INT AS slot FROM ranges) LEFT JOIN filled USING (column_name, slot)
UNION ALL
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label))::INT AS slot,
       label, NULL, NULL, count(*)
FROM labels
GROUP BY column_name, label
QUALIFY slot <= 10
