SELECT row_id, salary, status FROM ${salary_texts}
