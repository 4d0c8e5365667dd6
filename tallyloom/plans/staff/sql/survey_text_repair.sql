SELECT row_id, first_name, surnames, origin_country, city, gender, job_title FROM ${repaired_forms}
