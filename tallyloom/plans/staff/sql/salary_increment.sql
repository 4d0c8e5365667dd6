SELECT row_id, age_band, cost_level, group_rate, children_rate, age_rate, cost_rate,
       (group_rate + children_rate + age_rate + cost_rate)::DECIMAL(13, 6) AS total_rate
FROM ${rated_employees}
