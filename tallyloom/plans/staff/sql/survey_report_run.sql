SELECT report, row_count, coalesce(total, 0)::DECIMAL(32, 6) AS control_total
FROM (
    SELECT 'salary_increment', count(*), sum(total_rate)::DECIMAL(32, 6) FROM ${salary_increment}
    UNION ALL SELECT 'survey_profile', count(*), sum(null_count)::BIGINT FROM ${survey_profile}
    UNION ALL SELECT 'survey_clean', count(*), sum(salary)::DECIMAL(32, 6) FROM ${survey_clean}
    UNION ALL SELECT 'salary_by_gender', count(*), sum(max_salary)::DECIMAL(32, 6) FROM ${salary_by_gender}
    UNION ALL SELECT 'survey_enrich', count(*), sum(age)::BIGINT FROM ${survey_enrich}
    UNION ALL SELECT 'unmatched_cities', count(*), sum(rows_after)::BIGINT FROM ${unmatched_cities}
    UNION ALL SELECT 'raise_gap_attribution', count(*), sum(employees)::BIGINT FROM ${raise_gap_attribution}
    UNION ALL SELECT 'survey_melt', count(*), 0 FROM ${survey_melt}
    UNION ALL SELECT 'survey_ratio_features', count(*), 0 FROM ${survey_ratio_features}
    UNION ALL SELECT 'survey_group_export', count(*), sum(headcount)::BIGINT FROM ${survey_group_export}
) AS totals(report, row_count, total)
