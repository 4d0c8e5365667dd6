SELECT * FROM client_profiles QUALIFY entry_id = max(entry_id) OVER (PARTITION BY client_id)
