SELECT column_name, row_count, null_count, null_pct FROM ${survey_profile}
