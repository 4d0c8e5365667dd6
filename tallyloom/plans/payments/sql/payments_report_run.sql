SELECT report, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'top_company_by_average', count(*), sum(mean_amount) FROM ${top_company_by_average}
    UNION ALL SELECT 'selling_countries', count(*), sum(country_count)::BIGINT FROM ${selling_countries}
    UNION ALL SELECT 'transactions_of_country', count(*), 0 FROM ${transactions_of_country}
    UNION ALL SELECT 'companies_above_average', count(*), 0 FROM ${companies_above_average}
    UNION ALL SELECT 'inactive_companies', count(*), 0 FROM ${inactive_companies}
    UNION ALL SELECT 'frequent_users', count(*), sum(transactions)::BIGINT FROM ${frequent_users}
    UNION ALL SELECT 'average_amount_by_iban', count(*), sum(mean_amount) FROM ${average_amount_by_iban}
    UNION ALL SELECT 'top_days_by_revenue', count(*), sum(revenue) FROM ${top_days_by_revenue}
    UNION ALL SELECT 'amounts_in_range_on_dates', count(*), sum(amount) FROM ${amounts_in_range_on_dates}
    UNION ALL SELECT 'company_volume_class', count(*), sum(transactions)::BIGINT FROM ${company_volume_class}
) AS totals(report, row_count, total)
