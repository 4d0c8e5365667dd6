WITH tiers(insurance_code, category, base, fraud_rate) AS (
    VALUES (0, 'Baix risc', 120, 0.01), (1, 'Risc mitjà', 200, 0.05), (2, 'Risc alt', 350, 0.15),
           (3, 'Risc crític', 500, 0.30)
)
SELECT client_id, category, base::DECIMAL(18, 2) AS base_price, fraud_rate,
       (base * (age::BIGINT + 100) * 0.01)::DECIMAL(18, 2) AS price,
       row_number() OVER (ORDER BY fraud_rate DESC, price DESC, entry_id) AS place
FROM ${current_clients} JOIN tiers USING (insurance_code)
WHERE age IS NOT NULL
