SELECT report, row_count, coalesce(total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'top_users_by_revenue', count(*), sum(revenue) FROM ${top_users_by_revenue}
    UNION ALL SELECT 'monthly_transaction_counts', count(*), sum(transactions)::BIGINT
              FROM ${monthly_transaction_counts}
    UNION ALL SELECT 'amount_box_by_hour', count(*), sum(outliers)::BIGINT FROM ${amount_box_by_hour}
    UNION ALL SELECT 'weekday_activity', count(*), sum(transactions)::BIGINT FROM ${weekday_activity}
    UNION ALL SELECT 'country_concentration', count(*), sum(revenue) FROM ${country_concentration}
    UNION ALL SELECT 'seasonality_pivot', count(*), sum(m12) FROM ${seasonality_pivot}
    UNION ALL SELECT 'product_revenue_top', count(*), sum(list_revenue) FROM ${product_revenue_top}
    UNION ALL SELECT 'top_product_monthly_spread', count(*), sum(month_count)::BIGINT
              FROM ${top_product_monthly_spread}
    UNION ALL SELECT 'product_acquisition', count(*), sum(buyers)::BIGINT FROM ${product_acquisition}
    UNION ALL SELECT 'product_typology', count(*), sum(basket_revenue) FROM ${product_typology}
) AS totals(report, row_count, total)
