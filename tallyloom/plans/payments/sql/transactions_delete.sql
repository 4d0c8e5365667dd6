WITH listed AS (
    SELECT translate(trim(line_text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
    FROM inbox_lines
    WHERE feed = 'deletions' AND id <> ''
)
SELECT transaction_id, paid_at, amount
FROM ${distinct_transactions}
WHERE translate(transaction_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT IN (FROM listed)
