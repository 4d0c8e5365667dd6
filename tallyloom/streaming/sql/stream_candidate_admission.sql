SELECT application_id, vacancy_id, score, tier FROM ${candidate_selection} WHERE status = 'admitted'
