SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 0) AS control_total
FROM (
    SELECT 'api_response_audit', count(*), sum(calls) FROM ${api_response_audit}
    UNION ALL SELECT 'api_field_inventory', count(*), sum(filled) FROM ${api_field_inventory}
    UNION ALL SELECT 'api_posts_merge', count(*), sum(user_id) FROM ${api_posts_merge}
    UNION ALL SELECT 'artist_search_summary', count(*), sum(total_hits) FROM ${artist_search_summary}
    UNION ALL SELECT 'artist_search_table', count(*), sum(score) FROM ${artist_search_table}
    UNION ALL SELECT 'catalog_search_words', count(*), sum(titles_found) FROM ${catalog_search_words}
    UNION ALL SELECT 'catalog_first_resource', count(*), sum(resource_count) FROM ${catalog_first_resource}
    UNION ALL SELECT 'open_data_export', count(*), sum(injured) FROM ${open_data_export}
) AS totals(report, row_count, total)
