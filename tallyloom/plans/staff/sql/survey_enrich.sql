SELECT row_id, city, city_country, cost_index, transport_score, climate, birth_date, age FROM ${enriched_employees}
