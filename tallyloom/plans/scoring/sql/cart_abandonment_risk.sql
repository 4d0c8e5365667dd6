WITH behaviours(behaviour_code, segment, behaviour_factor) AS (
    VALUES (0, 'Navega però no afegeix productes', 0.10), (1, 'Afegeix productes però no checkout', 0.25),
           (2, 'Arriba al checkout però no paga', 0.50), (3, 'Cistella abandonada <24h', 0.75),
           (4, 'Cistella abandonada >24h', 0.90)
), ages(age_group, age_factor) AS (
    VALUES ('18-25', 1.20), ('26-40', 1.00), ('41-60', 0.85), ('60+', 0.70)
)
SELECT client_id, segment, behaviour_factor, age_factor, (behaviour_factor * age_factor)::DECIMAL(5, 4) AS risk,
       row_number() OVER (ORDER BY risk DESC, client_id) AS place
FROM ${current_clients} JOIN behaviours USING (behaviour_code) JOIN ages USING (age_group)
